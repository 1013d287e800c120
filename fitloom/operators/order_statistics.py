"""Exact order statistics and quantiles without a full sort.

Each pass builds a histogram of the value ranges that contain a target rank and keeps only the
bins containing one. Ranges shrink about 1000x per pass and only counts are shuffled, so even very
large groups and heavily skewed values take just a few scans.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fitloom.functions.columns import columns, nan_to_null
from fitloom.operators.ranking import with_running_totals
from fitloom.runtime.bounded import (
    collect_bounded,
    join_local,
    create_local_df,
    try_collect,
)

MAX_GROUPS = 50_000
BINS = 1024
# Sort the remaining ranges directly once they contain at most this many rows in total.
SORTED_ROWS = 200_000

# Clamp infinite values to this magnitude for binning, so that differences still fit in a double.
_MAX_MAGNITUDE = 1e300


@dataclass
class RankedGroup:
    """A group's non-null count and its resolved values, keyed by 1-based rank."""

    count: int
    values: dict[int, object] = field(default_factory=dict)

    def quantile(self, q: float) -> float | None:
        """Return quantile `q` by linear interpolation. Both adjacent ranks must already be in `values`."""
        if not self.count:
            return None
        index = q * (self.count - 1)
        lower, upper = (
            self.values[round_fn(index) + 1] for round_fn in (math.floor, math.ceil)
        )
        return (
            lower
            if lower == upper
            else lower + (upper - lower) * (index - math.floor(index))
        )


@dataclass(frozen=True)
class _Range:
    """The value range [`low`, `high`] for one (group, column) pair. `below` counts the values less than `low`."""

    slot: int
    low: float
    high: float
    below: int
    count: int
    ranks: list[int]


def values_at_ranks(
    df: DataFrame,
    value: Column,
    ranks_fn: Callable[[int], Iterable[int]],
    by: Sequence[str] = (),
    position: Callable[[Column], Column] | None = None,
) -> dict[tuple, RankedGroup]:
    """Return the values at the 1-based ascending ranks `ranks_fn(n)` for each group of `n` non-null values.

    For non-numeric values, `position` must be an order-preserving mapping to numbers.
    """
    search = _RankSearch(df, [value], by, position or _clamp)
    extents = collect_bounded(search.extents(), MAX_GROUPS, "groups")
    return dict(zip(map(search.group_of, extents), search.find(extents, ranks_fn)))


def quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    extra_aggs: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group and `column_name`, ignoring null and NaN.

    Each entry in `probabilities` produces one output column. `extra_aggs` are additional aggregates
    of the values, computed during the first scan.
    """

    def get_adjacent_ranks(count: int) -> list[int]:
        return [
            round_fn(q * (count - 1)) + 1
            for q in probabilities.values()
            for round_fn in (math.floor, math.ceil)
        ]

    search = _RankSearch(
        df, [nan_to_null(df, name).cast("double") for name in cols], by, _clamp
    )
    summary_df = search.extents(
        *[
            agg_fn(F.col("_value")).alias(name)
            for name, agg_fn in (extra_aggs or {}).items()
        ]
    )
    extents = try_collect(summary_df, MAX_GROUPS)
    if extents is None:
        quantiles_df = _sort_based_quantiles(
            search.values(), summary_df, probabilities, [*by, "_column"]
        )
    else:
        groups = search.find(extents, get_adjacent_ranks)
        rows = [
            [*row.values(), *map(group.quantile, probabilities.values())]
            for row, group in zip(extents, groups)
        ]
        schema = StructType(
            [
                *summary_df.schema,
                *(StructField(name, DoubleType()) for name in probabilities),
            ]
        )
        quantiles_df = create_local_df(df.sparkSession, rows, schema)
    column_name = F.get(F.lit(list(cols)), "_column").alias("column_name")
    return quantiles_df.select(
        *columns(by), column_name, *(extra_aggs or ()), *probabilities
    )


class _RankSearch:
    """Multi-pass histogram search over columns of a DataFrame. A slot identifies one (group, column) pair."""

    def __init__(
        self,
        df: DataFrame,
        values: list[Column],
        by: Sequence[str],
        position: Callable[[Column], Column],
    ):
        self._by = by
        self._width = len(values)
        self._position = position
        self._rows = df.select(*columns(by), F.array(*values).alias("_values"))

    def group_of(self, extent: dict) -> tuple:
        return tuple(extent[name] for name in self._by)

    def values(self, rows: DataFrame | None = None) -> DataFrame:
        long_df = (self._rows if rows is None else rows).select(
            "*", F.posexplode("_values").alias("_column", "_value")
        )
        return long_df.withColumn("_position", self._position(F.col("_value")))

    def extents(self, *extra_aggs: Column) -> DataFrame:
        return (
            self.values()
            .groupBy(*columns(self._by), "_column")
            .agg(*_range_aggregates(), *extra_aggs)
        )

    def find(
        self, extents: list[dict], ranks_fn: Callable[[int], Iterable[int]]
    ) -> list[RankedGroup]:
        groups = dict.fromkeys(map(self.group_of, extents))
        slot_offsets = {group: i * self._width for i, group in enumerate(groups)}
        extents_by_slot = {
            slot_offsets[self.group_of(row)] + row["_column"]: row for row in extents
        }
        results = {
            slot: RankedGroup(row["_count"]) for slot, row in extents_by_slot.items()
        }
        ranges = [
            _Range(
                slot,
                row["_low"],
                row["_high"],
                0,
                row["_count"],
                sorted(set(ranks_fn(row["_count"]))),
            )
            for slot, row in extents_by_slot.items()
            if row["_count"]
        ]
        slot_lookup = [(*group, slot) for group, slot in slot_offsets.items()]
        while ranges:
            indexed_df = join_local(
                self._rows, self._by, slot_lookup, StructType.fromDDL("_slot int")
            )
            values_df = self.values(indexed_df).withColumn(
                "_slot", F.col("_slot") + F.col("_column")
            )
            next_ranges = []
            for range_id, exact_value, low, high, below, count in map(
                dict.values, _find_rank_bins(values_df, ranges)
            ):
                bin_ranks = [
                    rank
                    for rank in ranges[range_id].ranks
                    if below < rank <= below + count
                ]
                if exact_value is None:
                    next_ranges.append(
                        _Range(
                            ranges[range_id].slot, low, high, below, count, bin_ranks
                        )
                    )
                else:
                    results[ranges[range_id].slot].values.update(
                        dict.fromkeys(bin_ranks, exact_value)
                    )
            ranges = next_ranges
        return list(results.values())


def _clamp(value: Column) -> Column:
    number = value.cast("double")
    return F.when(
        F.abs(number) > _MAX_MAGNITUDE, F.signum(number) * _MAX_MAGNITUDE
    ).otherwise(number)


def _range_aggregates() -> list[Column]:
    return [
        F.min("_position").alias("_low"),
        F.max("_position").alias("_high"),
        F.count("_value").alias("_count"),
    ]


def _find_rank_bins(values: DataFrame, ranges: list[_Range]) -> list[dict]:
    """Run one histogram pass and return the bins that contain a target rank.

    Sufficiently small ranges get one bin per distinct value, with the value stored in `_exact`.
    """
    all_small = sum(r.count for r in ranges) <= SORTED_ROWS
    bounds = [
        (
            r.slot,
            range_id,
            r.low,
            r.high,
            all_small or r.count <= BINS or r.low == r.high,
        )
        for range_id, r in enumerate(ranges)
    ]
    position = F.col("_position")
    low = F.col("_from")
    high = F.col("_to")
    is_small = F.col("_small")
    schema = StructType.fromDDL("_range int, _from double, _to double, _small boolean")
    bins = (
        join_local(values, ["_slot"], bounds, schema)
        .filter(position.between(low, high))
        .groupBy(
            "_range",
            F.when(~is_small, F.floor((position - low) / (high - low) * BINS)).alias(
                "_bin"
            ),
            F.when(is_small, F.col("_value")).alias("_exact"),
        )
    )
    target_ranks = [(range_id, r.below, r.ranks) for range_id, r in enumerate(ranges)]
    schema = StructType.fromDDL("_skipped bigint, _ranks array<bigint>")
    histogram_df = join_local(
        bins.agg(*_range_aggregates()), ["_range"], target_ranks, schema
    )
    window = (
        Window.partitionBy("_range")
        .orderBy("_bin", "_exact")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = histogram_df.withColumn(
        "_below", F.col("_skipped") + F.sum("_count").over(window) - F.col("_count")
    )
    matched_df = offsets_df.filter(
        F.exists(
            "_ranks", lambda rank: (rank - F.col("_below")).between(1, F.col("_count"))
        )
    )
    result_df = matched_df.select(
        "_range", "_exact", "_low", "_high", "_below", "_count"
    )
    return collect_bounded(result_df, sum(len(r.ranks) for r in ranges), "bins")


def _sort_based_quantiles(
    values: DataFrame,
    summary: DataFrame,
    probabilities: Mapping[str, float],
    by: Sequence[str],
) -> DataFrame:
    """Compute quantiles from cumulative counts of the sorted distinct values.

    This is the fallback when there are too many groups to coordinate the search from the driver.
    """
    counts_df = (
        values.filter(F.col("_value").isNotNull())
        .groupBy(*columns(by), "_value")
        .agg(F.count("*").alias("_n"))
    )
    cumulative_df = with_running_totals(
        counts_df, [F.col("_value")], {"_upto": F.col("_n")}, by
    )

    def build_quantile_expr(q: float) -> Column:
        index = q * (F.col("_upto_total") - 1)
        lower, upper = (
            F.min(F.when(F.col("_upto") > round_fn(index), F.col("_value")))
            for round_fn in (F.floor, F.ceil)
        )
        return F.when(lower == upper, lower).otherwise(
            lower + (upper - lower) * F.max(index - F.floor(index))
        )

    group_key = F.struct(columns(by)).alias("_group")
    quantiles_df = cumulative_df.groupBy(group_key).agg(
        *[build_quantile_expr(q).alias(name) for name, q in probabilities.items()]
    )
    return summary.select("*", group_key).join(quantiles_df, "_group", "left")
