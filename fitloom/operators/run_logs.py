"""Learning curves and early stopping, computed from the batch logs of multiple training runs.

A log has one record per `run_id`, `epoch`, `phase` and `step`, with `batch_rows`, `loss` and `correct`.
"""

from collections.abc import Sequence
from itertools import count
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.operators.ranking import with_running_totals
from fitloom.runtime.storage import materialize

EPOCH_KEY = ("run_id", "epoch", "phase")

# Very long epochs and runs are processed in blocks of this many steps or epochs.
STEPS_PER_BLOCK = 65536
EPOCHS_PER_BLOCK = 65536


def deduplicate_steps(log_df: DataFrame) -> DataFrame:
    """Drop redelivered log records, keeping one per run, epoch, phase and step."""
    return log_df.dropDuplicates([*EPOCH_KEY, "step"])


def epoch_metrics(log_df: DataFrame, by: Sequence[str] = EPOCH_KEY) -> DataFrame:
    """Compute step and row counts, row-weighted mean loss, accuracy and the latest log timestamp per epoch."""
    sums = {name: F.sum(term) for name, term in weighted_metric_terms().items()}
    return (
        deduplicate_steps(log_df)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_steps"),
            F.sum("batch_rows").alias("n_rows"),
            F.try_divide(sums["summed_loss"], sums["loss_rows"]).alias("mean_loss"),
            F.try_divide(sums["correct_rows"], sums["judged_rows"]).alias("accuracy"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )


def learning_curves(log_df: DataFrame) -> DataFrame:
    """Return each step's unweighted running mean loss within its epoch, plus the epoch's loss and accuracy."""
    steps_df = deduplicate_steps(
        log_df.select(*EPOCH_KEY, "step", "batch_rows", "loss", "correct")
    )
    loss, step = F.col("loss"), F.col("step")
    sum_exprs = {
        "losses": loss,
        "n_losses": loss.isNotNull().cast("int"),
        **weighted_metric_terms(),
    }
    return with_running_totals(
        steps_df, [step], sum_exprs, EPOCH_KEY, F.floor(step / STEPS_PER_BLOCK)
    ).select(
        *EPOCH_KEY,
        "step",
        F.try_divide("losses", "n_losses").alias("running_loss"),
        F.try_divide("summed_loss_total", "loss_rows_total").alias("epoch_loss"),
        F.try_divide("correct_rows_total", "judged_rows_total").alias("epoch_accuracy"),
    )


def early_stopping(
    epochs_df: DataFrame,
    run_key: Sequence[str],
    metric: str,
    patience: int,
    min_delta: float = 0.0,
    mode: Literal["min", "max"] = "min",
) -> DataFrame:
    """Return each run's `stop_epoch` (null if it never stops), and the `best_epoch` and `best_value` before it.

    An epoch improves if its metric beats that of the last improving epoch by more than `min_delta`. NaN
    never improves, and null metrics are skipped. A run stops after `patience` consecutive epochs without
    improvement. This is a fold in epoch order, so each run's state carries over between blocks of epochs.
    """
    sign = {"min": 1.0, "max": -1.0}[mode]
    entry = F.when(
        F.col(metric).isNotNull(),
        F.struct("epoch", (sign * F.col(metric)).alias("value")),
    )
    blocks_df = epochs_df.groupBy(
        *run_key, F.floor(F.col("epoch") / EPOCHS_PER_BLOCK).alias("block")
    ).agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    blocks_df = materialize(blocks_df)
    # Only block numbers go through this window, not the collected entries.
    block_order_df = blocks_df.select(
        *run_key,
        "block",
        F.row_number()
        .over(Window.partitionBy(*run_key).orderBy("block"))
        .alias("turn"),
    )

    def fold_entries(start_state: Column) -> Column:
        return F.aggregate(
            "entries",
            start_state,
            lambda state, epoch: _update_early_stopping_state(
                state, epoch, patience, min_delta
            ),
        )

    def get_blocks(iteration: int) -> DataFrame:
        return blocks_df.join(
            block_order_df.filter(F.col("turn") == iteration), [*run_key, "block"]
        ).select(*run_key, "entries")

    initial_state = F.expr(
        "struct(int(null) AS stop_epoch, int(null) AS best_epoch, double(null) AS best, 0 AS stale)"
    )
    states_df = get_blocks(1).select(
        *run_key, fold_entries(initial_state).alias("state")
    )
    for iteration in count(2):
        active_runs_df = states_df.filter(F.col("state.stop_epoch").isNull())
        if active_runs_df.join(
            block_order_df.filter(F.col("turn") == iteration),
            list(run_key),
            "left_semi",
        ).isEmpty():
            break
        joined_df = states_df.join(get_blocks(iteration), list(run_key), "left")
        states_df = materialize(
            joined_df.select(
                *run_key,
                F.coalesce(fold_entries(F.col("state")), "state").alias("state"),
            )
        )
    return states_df.select(
        *run_key,
        "state.stop_epoch",
        "state.best_epoch",
        (sign * F.col("state.best")).alias("best_value"),
    )


def weighted_metric_terms() -> dict[str, Column]:
    """Return the per-record numerator and denominator terms for an epoch's mean loss and accuracy."""
    batch_rows = F.col("batch_rows")
    return {
        "summed_loss": F.col("loss") * batch_rows,
        "loss_rows": F.when(F.col("loss").isNotNull(), batch_rows),
        "correct_rows": F.col("correct"),
        "judged_rows": F.when(F.col("correct").isNotNull(), batch_rows),
    }


def _update_early_stopping_state(
    state: Column, entry: Column, patience: int, min_delta: float
) -> Column:
    epoch = entry["epoch"].cast("int")
    value = entry["value"]
    stale_epochs = state["stale"] + 1
    is_improvement = ~F.isnan(value) & (
        state["best"].isNull() | (value < state["best"] - min_delta)
    )
    improved_state = (
        state.withField("best_epoch", epoch)
        .withField("best", value)
        .withField("stale", F.lit(0))
    )
    unimproved_state = state.withField("stale", stale_epochs).withField(
        "stop_epoch", F.when(stale_epochs >= patience, epoch)
    )
    return (
        F.when(state["stop_epoch"].isNotNull(), state)
        .when(is_improvement, improved_state)
        .otherwise(unimproved_state)
    )
