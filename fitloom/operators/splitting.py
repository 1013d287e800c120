"""Holdout sets and folds of exact size.

Only the values at the cuts are searched for. Assigning rows is then a comparison with those values,
so the rows are never shuffled and the result does not depend on how they are stored.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fitloom.functions.columns import column, columns
from fitloom.functions.hashing import hex_position, shuffle_key
from fitloom.operators.order_statistics import values_at_ranks
from fitloom.runtime.bounded import join_local

SplitSizesFn = Callable[[int], Sequence[int]]


def ceil_fraction(count: int, fraction: float) -> int:
    """`ceil(count * fraction)`, with the fraction taken as written: 0.1 of 30 is 3, not 4."""
    return math.ceil(count * Fraction(str(fraction)))


def part(df: DataFrame, split: str) -> DataFrame:
    """The rows of one split."""
    return df.filter(F.col("split") == split)


def train_test_split(
    df: DataFrame,
    key: Sequence[str],
    test_size: float = 0.25,
    seed: int = 0,
    stratify: Sequence[str] = (),
) -> DataFrame:
    """Add `split`: of every `n` shuffled rows of a stratum, `ceil(n * test_size)` are `test`."""
    return shuffle_split(
        df,
        key,
        seed,
        ["test", "train"],
        lambda n: [ceil_fraction(n, test_size)],
        stratify,
    )


def train_val_test_split(
    df: DataFrame,
    key: Sequence[str],
    test_size: float,
    val_size: float,
    seed: int = 0,
    stratify: Sequence[str] = (),
) -> DataFrame:
    """Add `split`: take the test rows first, then `val_size` of the remaining rows for validation."""

    def sizes(count: int) -> list[int]:
        test = ceil_fraction(count, test_size)
        return [test, ceil_fraction(count - test, val_size)]

    return shuffle_split(df, key, seed, ["test", "val", "train"], sizes, stratify)


def halved_holdout_split(
    df: DataFrame,
    key: Sequence[str],
    holdout_size: float = 0.3,
    seed: int = 0,
    stratify: Sequence[str] = (),
) -> DataFrame:
    """Add `split`: hold rows out, then halve them into `test` and `val`. An odd one goes to `test`."""

    def sizes(count: int) -> list[int]:
        held_out = ceil_fraction(count, holdout_size)
        return [held_out - held_out // 2, held_out // 2]

    return shuffle_split(df, key, seed, ["test", "val", "train"], sizes, stratify)


def ordered_split(
    df: DataFrame, order: str, val_size: float, output: str = "split"
) -> DataFrame:
    """Mark the last `ceil(n * val_size)` rows by a unique numeric column as `val`, the others as `train`."""
    return _cut(
        df,
        column(order),
        None,
        ["train", "val"],
        lambda n: [n - ceil_fraction(n, val_size)],
        (),
        output,
    )


def assign_folds(
    df: DataFrame,
    order: str,
    folds: int,
    stratify: Sequence[str] = (),
    output: str = "fold",
) -> DataFrame:
    """Cut each stratum, by a unique numeric column, into contiguous folds from 0, larger ones first."""

    def sizes(count: int) -> list[int]:
        size, larger = divmod(count, folds)
        return [size + (fold < larger) for fold in range(folds - 1)]

    return _cut(df, column(order), None, range(folds), sizes, stratify, output)


def shuffle_split(
    df: DataFrame,
    key: Sequence[str],
    seed: int,
    labels: Sequence,
    sizes: SplitSizesFn,
    stratify: Sequence[str] = (),
    output: str = "split",
) -> DataFrame:
    """Shuffle each stratum by its unique key and label consecutive runs of rows.

    `sizes(n)` gives the lengths of the runs for a stratum of `n` rows; the last label takes the rest.
    """
    return _cut(
        df,
        shuffle_key(seed, *columns(key)),
        hex_position,
        labels,
        sizes,
        stratify,
        output,
    )


def _cut(
    df: DataFrame,
    order: Column,
    position,
    labels: Sequence,
    sizes: SplitSizesFn,
    by: Sequence[str],
    output: str,
) -> DataFrame:
    def ends(count: int) -> list[int]:
        return [min(end, count) for end in accumulate(sizes(count))]

    strata = values_at_ranks(
        df, order, lambda count: filter(None, ends(count)), by, position
    )
    cuts = [
        (*group, *map(found.values.get, ends(found.count)))
        for group, found in strata.items()
    ]
    ordered = df.withColumn("_order", order)
    fields = StructType(
        [
            StructField(f"_cut{i}", ordered.schema["_order"].dataType)
            for i in range(len(labels) - 1)
        ]
    )
    runs = [
        F.when(F.col("_order") <= F.col(cut), label)
        for cut, label in zip(fields.names, labels)
    ]
    labelled = join_local(ordered, by, cuts, fields).withColumn(
        output, F.coalesce(*runs, F.lit(labels[-1]))
    )
    return labelled.drop("_order", *fields.names)
