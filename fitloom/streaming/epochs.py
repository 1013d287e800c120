"""Stateful per-epoch aggregation of a training log stream that may contain late or duplicate events."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fitloom.operators.run_logs import EPOCH_KEY, weighted_metric_terms

BLOCK_KEY = (*EPOCH_KEY, "block")
STEPS_PER_BLOCK = 4096

# Number of consecutive epochs in a run that share one state row, and therefore one Python call.
EPOCHS_PER_PAGE = 64

_STATE_SCHEMA = "epoch array<int>, phase array<string>, seen array<binary>, micros array<long>, sums array<array<double>>"
_SUM_COLUMNS = (
    "n_steps",
    "n_rows",
    "n_diverged",
    "summed_loss",
    "loss_rows",
    "correct_rows",
    "judged_rows",
)


def block_totals(
    training_log: DataFrame, steps_per_block: int = STEPS_PER_BLOCK
) -> DataFrame:
    """Return a stream of updated totals per epoch, deduplicated by step. Long epochs span several `block`s.

    Each block's state holds its sums and a bitmap of the steps already counted.
    """
    is_diverged = F.isnan("loss")
    metric_terms = {
        "n_steps": F.lit(1),
        "n_rows": F.col("batch_rows"),
        "n_diverged": is_diverged,
        **weighted_metric_terms(),
    }
    # Exclude NaN losses from the sum, since the pandas round trip would convert NaN to null.
    metric_terms["summed_loss"] = F.when(~is_diverged, metric_terms["summed_loss"])
    events = training_log.select(
        *EPOCH_KEY,
        F.floor(F.col("step") / steps_per_block).alias("block"),
        F.floor(F.col("epoch") / EPOCHS_PER_PAGE).alias("page"),
        F.pmod("step", steps_per_block).alias("place"),
        F.unix_micros("logged_at").alias("micros"),
        *[
            F.zeroifnull(metric_terms[name].cast("double")).alias(name)
            for name in _SUM_COLUMNS
        ],
    )
    output_schema = events.select(
        *BLOCK_KEY, "micros", F.array(*_SUM_COLUMNS).alias("amounts")
    ).schema
    totals = events.groupBy("run_id", "page", "block").applyInPandasWithState(
        _update_block_totals,
        output_schema,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    sums = [F.col("amounts")[i].alias(name) for i, name in enumerate(_SUM_COLUMNS)]
    return totals.select(
        *BLOCK_KEY, *sums, F.timestamp_micros("micros").alias("last_logged_at")
    )


def epoch_metrics_from_blocks(totals: DataFrame) -> DataFrame:
    """Aggregate the latest block totals into per-epoch counts, row-weighted mean loss, accuracy and last log time."""
    mean_loss = F.try_divide(F.sum("summed_loss"), F.sum("loss_rows"))
    return totals.groupBy(*EPOCH_KEY).agg(
        F.sum("n_steps").cast("bigint").alias("n_steps"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.when(F.sum("n_diverged") > 0, float("nan"))
        .otherwise(mean_loss)
        .alias("mean_loss"),
        F.try_divide(F.sum("correct_rows"), F.sum("judged_rows")).alias("accuracy"),
        F.max("last_logged_at").alias("last_logged_at"),
    )


class _StatePage:
    """Array-backed state with one row per `(epoch, phase)`: a bitmap of seen steps, the latest timestamp and sums."""

    def __init__(
        self, epochs: list, phases: list, bitmaps: list, micros: list, sums: list
    ):
        self.rows = {
            epoch_key: row_idx for row_idx, epoch_key in enumerate(zip(epochs, phases))
        }
        width = max(map(len, bitmaps), default=0)
        little_endian_bytes = b"".join(
            bytes(bitmap)[::-1].ljust(width, b"\0") for bitmap in bitmaps
        )
        self.seen = np.frombuffer(little_endian_bytes, np.uint8).reshape(
            len(bitmaps), width
        )
        self.micros = np.array(micros, np.int64)
        self.sums = np.reshape(sums, (-1, len(_SUM_COLUMNS)))

    def count(self, events: pd.DataFrame) -> np.ndarray:
        """Accumulate the first event for each unseen step and return the indices of the updated rows."""
        phase_codes, phases = pd.factorize(events["phase"].to_numpy())
        key_codes, inverse = np.unique(
            events["epoch"].to_numpy(np.int64) * len(phases) + phase_codes,
            return_inverse=True,
        )
        epoch_keys = zip(
            (key_codes // len(phases)).tolist(), phases[key_codes % len(phases)]
        )
        row_idx = np.array(
            [
                self.rows.setdefault(epoch_key, len(self.rows))
                for epoch_key in epoch_keys
            ]
        )[inverse]
        step_offsets = events["place"].to_numpy()
        self._make_room(step_offsets.max() // 8 + 1)

        _, first_idx = np.unique(
            row_idx * (step_offsets.max() + 1) + step_offsets, return_index=True
        )
        bitmasks = (1 << step_offsets % 8).astype(np.uint8)
        new_idx = first_idx[
            self.seen[row_idx[first_idx], step_offsets[first_idx] // 8]
            & bitmasks[first_idx]
            == 0
        ]
        np.bitwise_or.at(
            self.seen, (row_idx[new_idx], step_offsets[new_idx] // 8), bitmasks[new_idx]
        )
        np.maximum.at(
            self.micros, row_idx[new_idx], events["micros"].to_numpy()[new_idx]
        )
        np.add.at(
            self.sums,
            row_idx[new_idx],
            np.column_stack(
                [events[name].to_numpy()[new_idx] for name in _SUM_COLUMNS]
            ),
        )
        return np.unique(row_idx[new_idx])

    def stored(self) -> tuple[list, ...]:
        """Serialize this page as a tuple of constructor arguments."""
        bitmaps = [bits.tobytes().rstrip(b"\0")[::-1] for bits in self.seen]
        return (
            *map(list, zip(*self.rows)),
            bitmaps,
            self.micros.tolist(),
            self.sums.tolist(),
        )

    def _make_room(self, width: int) -> None:
        n_new_rows = len(self.rows) - len(self.seen)
        self.seen = np.pad(
            self.seen, [(0, n_new_rows), (0, max(width - self.seen.shape[1], 0))]
        )
        self.micros = np.append(
            self.micros, np.full(n_new_rows, np.iinfo(np.int64).min)
        )
        self.sums = np.concatenate(
            [self.sums, np.zeros((n_new_rows, len(_SUM_COLUMNS)))]
        )


def _update_block_totals(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    run_id, _, block = key
    page = _StatePage(*(state.get if state.exists else [[]] * 5))
    updated_idx = np.unique(
        np.concatenate([page.count(frame) for frame in frames if len(frame)])
    )
    state.update(page.stored())
    if len(updated_idx):
        epochs, phases = (
            np.array(values, object)[updated_idx] for values in zip(*page.rows)
        )
        totals = {
            "micros": page.micros[updated_idx],
            "amounts": list(page.sums[updated_idx]),
        }
        yield pd.DataFrame(
            {**dict(zip(BLOCK_KEY, (run_id, epochs, phases, block))), **totals}
        )
