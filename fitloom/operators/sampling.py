"""Reproducible sampling, class downsampling, bootstrap replicates and mini-batches."""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.columns import column, columns
from fitloom.functions.hashing import shuffle_key
from fitloom.operators.ranking import with_row_numbers
from fitloom.operators.splitting import shuffle_split
from fitloom.runtime.batches import group_indices_by_value, to_lists
from fitloom.runtime.bounded import collect_single_row

# Samples up to this size use a per-task top-k; larger ones use a distributed sort.
SMALL_SAMPLE = 100_000

_BOOTSTRAP_BLOCK_SIZE = 1024


def sample_rows(
    df: DataFrame, key: Sequence[str], count: int, seed: int = 0
) -> DataFrame:
    """Sample exactly `count` rows (all, if fewer) without replacement and add a 1-based `sample_no`."""
    sort_key = shuffle_key(seed, *columns(key))
    if count > SMALL_SAMPLE:
        sampled_df = shuffle_split(
            df, key, seed, [True, False], lambda _: [count], output="_drawn"
        ).filter("_drawn")
        numbered_df = with_row_numbers(sampled_df, [sort_key], output="sample_no")
        return numbered_df.select(*columns(df.columns), F.col("sample_no").cast("int"))
    return (
        df.orderBy(sort_key)
        .limit(count)
        .withColumn("sample_no", F.row_number().over(Window.orderBy(sort_key)))
    )


def rebalance(
    df: DataFrame, key: Sequence[str], label: str, ratio: float, seed: int = 0
) -> DataFrame:
    """Keep all `n` rows of class 0 and `floor(n * ratio)` random rows of class 1 (all, if fewer)."""
    negatives_df = df.filter(column(label) == 0)
    positives_df = df.filter(column(label) == 1)
    sample_size = math.floor(negatives_df.count() * Fraction(str(ratio)))
    flagged_df = shuffle_split(
        positives_df, key, seed, [True, False], lambda _: [sample_size], output="_kept"
    )
    return negatives_df.unionByName(flagged_df.filter("_kept").drop("_kept"))


def bootstrap_counts(
    df: DataFrame, key: Sequence[str], replicates: int, seed: int = 0
) -> DataFrame:
    """Add `draws`, the row's count in each bootstrap replicate of exactly `n` draws with replacement.

    Individual draws are never materialized. Each block of rows computes its own counts by recursive
    binomial splitting with shared seeds (Sanders et al., 2018), so tasks stay consistent without a shuffle.
    """
    numbered_df = with_row_numbers(df, columns(key), output="_row")
    total = collect_single_row(numbered_df.agg(F.count("*").alias("rows")))["rows"]

    @F.arrow_udf("array<int>")
    def sample_draw_counts(row_numbers: pa.Array) -> pa.Array:
        blocks, offsets = np.divmod(row_numbers.to_numpy() - 1, _BOOTSTRAP_BLOCK_SIZE)
        counts = np.empty((len(blocks), replicates), np.int32)
        for block, row_indices in group_indices_by_value(blocks):
            counts[row_indices] = _sample_block_counts(block, total, replicates, seed)[
                offsets[row_indices]
            ]
        return to_lists(counts)

    return numbered_df.withColumn("draws", sample_draw_counts("_row")).drop(
        "_row", "_row_total"
    )


def assign_batches(
    df: DataFrame,
    key: Sequence[str],
    batch_size: int,
    epochs: int,
    by: Sequence[str] = (),
    seed: int | None = 0,
) -> DataFrame:
    """Assign each group's rows to mini-batches per `epoch`, adding `batch_no` and `n_batches`.

    Only the last batch may be partial. Rows are reshuffled every epoch, or kept in key order if `seed=None`.
    """
    exploded_df = df.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    random_order = (
        [] if seed is None else [F.xxhash64(F.lit(seed), "epoch", *columns(key))]
    )
    numbered_df = with_row_numbers(
        exploded_df, [*random_order, *columns(key)], [*by, "epoch"], "_row"
    )
    batch_exprs = {
        "n_batches": F.expr(f"(_row_total + {batch_size - 1}) div {batch_size}"),
        "batch_no": F.expr(f"(_row - 1) div {batch_size}"),
    }
    return numbered_df.withColumns(batch_exprs).drop("_row", "_row_total")


def _sample_block_counts(
    block: int, total: int, replicates: int, seed: int
) -> np.ndarray:
    def count_rows(start: int, end: int) -> int:
        return min(end * _BOOTSTRAP_BLOCK_SIZE, total) - start * _BOOTSTRAP_BLOCK_SIZE

    start = 0
    end = math.ceil(total / _BOOTSTRAP_BLOCK_SIZE)
    draws = np.full(replicates, total)
    while end - start > 1:
        middle = (start + end) // 2
        left_probability = count_rows(start, middle) / count_rows(start, end)
        left_draws = np.random.default_rng([seed, start, end]).binomial(
            draws, left_probability
        )
        start, end, draws = (
            (start, middle, left_draws)
            if block < middle
            else (middle, end, draws - left_draws)
        )
    n_rows = count_rows(start, end)
    return (
        np.random.default_rng([seed, start, end])
        .multinomial(draws, np.full(n_rows, 1 / n_rows))
        .T
    )
