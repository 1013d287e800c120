"""Row numbers and running totals over groups of any size.

A window partitioned by group sorts each group in a single task. To avoid that, groups are split into
ordered blocks. Only block totals go through the group-level window, and each block is then offset
by the total of the preceding blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.columns import columns
from fitloom.runtime.bounded import broadcast_if_small, join_lookup
from fitloom.runtime.storage import materialize


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column],
    by: Sequence[str] = (),
    output: str = "row_no",
) -> DataFrame:
    """Add the 1-based row number within each group as `output`, and the group size as `<output>_total`.

    `order_by` should end with a unique key so that ties cannot skew the range partitions.
    """
    sort_keys = [*columns(by), *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    id_exprs = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    keyed_df = _with_block_key(
        materialize(sorted_df.withColumns(id_exprs)), by, F.col("_range")
    )
    blocks_df = keyed_df.groupBy("_block").agg(
        F.count("*").alias(output), F.min("_serial").alias("_first")
    )
    joined_df = keyed_df.join(
        broadcast_if_small(_with_block_offsets(blocks_df, by, [output])), "_block"
    )
    row_number = F.col(f"_before_{output}") + F.col("_serial") - F.col("_first") + 1
    return joined_df.select(
        *columns(df.columns), row_number.alias(output), f"{output}_total"
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    sum_exprs: Mapping[str, Column],
    by: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add an inclusive running total `<name>` and a group total `<name>_total` for each of `sum_exprs`.

    Nulls count as 0. If the ordering already divides into blocks of bounded size, as line numbers
    do, pass the block expression as `block`; otherwise blocks are derived by range partitioning.
    """
    values_df = df.withColumns(dict(sum_exprs))
    if block is None:
        partitioned_df = values_df.repartitionByRange(*columns(by), *order_by)
        values_df = materialize(
            partitioned_df.withColumn("_range", F.spark_partition_id())
        )
        block = F.col("_range")
    values_df = _with_block_key(values_df, by, block)
    blocks_df = values_df.groupBy("_block").agg(
        *[F.sum(name).alias(name) for name in sum_exprs]
    )
    running_window = (
        Window.partitionBy("_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_df = values_df.withColumns(
        {name: F.zeroifnull(F.sum(name).over(running_window)) for name in sum_exprs}
    )
    return running_df.join(
        _with_block_offsets(blocks_df, by, list(sum_exprs)), "_block"
    ).select(
        *columns(df.columns),
        *[(F.col(f"_before_{name}") + F.col(name)).alias(name) for name in sum_exprs],
        *[f"{name}_total" for name in sum_exprs],
    )


def top_per_group(
    df: DataFrame,
    order_by: Sequence[Column],
    by: Sequence[str],
    k: int,
    output: str = "rank",
) -> DataFrame:
    """Return the top `k` rows per group, ranked from 1. Spark applies the group limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(columns(by)).orderBy(*order_by))
    return df.withColumn(output, rank).filter(F.col(output) <= k)


def mark_best(
    df: DataFrame, score: Column, tie_break: Column, by: Sequence[str]
) -> DataFrame:
    """Add `is_best` to flag each group's lowest non-null score, breaking ties by the smallest `tie_break`."""
    rank_key = F.when(
        score.isNotNull(), F.struct(score.alias("score"), tie_break.alias("tie_break"))
    )
    keyed_df = materialize(
        df.withColumns({"_group": F.struct(columns(by)), "_standing": rank_key})
    )
    best_df = keyed_df.groupBy("_group").agg(
        F.min("_standing").alias("_best"), F.count("*").alias("_size")
    )
    is_best = F.coalesce(F.col("_standing") == F.col("_best"), F.lit(False))
    return join_lookup(keyed_df, best_df, "_group", "_size").select(
        *columns(df.columns), is_best.alias("is_best")
    )


def _with_block_key(df: DataFrame, by: Sequence[str], block: Column) -> DataFrame:
    """Add `_block`, a struct of the group keys and block number.

    Using a single struct makes the join null-safe and lets the window and join share a shuffle.
    """
    keys = [key.alias(f"key{position}") for position, key in enumerate(columns(by))]
    return df.withColumn("_block", F.struct(*keys, block.alias("number")))


def _with_block_offsets(
    blocks_df: DataFrame, by: Sequence[str], names: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(
        [f"_block.key{position}" for position in range(len(by))]
    ).orderBy("_block.number")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_exprs = {}
    for name in names:
        window_exprs[f"_before_{name}"] = F.zeroifnull(
            F.sum(name).over(preceding_window)
        )
        window_exprs[f"{name}_total"] = F.zeroifnull(F.sum(name).over(full_window))
    return blocks_df.withColumns(window_exprs).drop(*names)
