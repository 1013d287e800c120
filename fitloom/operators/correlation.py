"""Long-format correlation matrices, and feature selection by correlation and collinearity."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.columns import column, nan_to_null
from fitloom.operators.moments import Moments, moments, pairwise_moments
from fitloom.operators.profiling import unpivot_columns
from fitloom.operators.ranking import with_running_totals
from fitloom.runtime.bounded import create_local_df, join_lookup
from fitloom.runtime.storage import materialize

# A feature whose unexplained variance ratio is below this is treated as a linear combination of the others.
PERFECT_FIT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PruningResult:
    """Dropped features in removal order, and the variance inflation factor (VIF) of each retained feature."""

    dropped: list[str]
    kept: dict[str, float]


def pearson_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return sample `covariance` and `pearson` for every ordered column pair, using pairwise-complete rows."""
    stats = pairwise_moments(df, cols)
    return _matrices_to_df(
        df.sparkSession,
        cols,
        stats.count,
        covariance=stats.covariance,
        pearson=stats.correlation,
    )


def spearman_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return `spearman` for every ordered column pair, using complete rows and average ranks for ties.

    Only distinct values are sorted, so the dominant value of a skewed column is ranked just once.
    """
    aliases = [f"c{i}" for i in range(len(cols))]
    complete_df = (
        df.select([nan_to_null(df, name).cast("double") for name in cols])
        .toDF(*aliases)
        .dropna()
    )
    counts_df = (
        unpivot_columns(complete_df, aliases).groupBy("column_name", "value").count()
    )
    cumulative_df = with_running_totals(
        counts_df, [F.col("value")], {"last": F.col("count")}, ["column_name"]
    )
    avg_rank = F.col("last") - (F.col("count") - 1) / 2
    ranks_df = materialize(
        cumulative_df.select("column_name", "value", "count", avg_rank.alias("rank"))
    )
    for alias in aliases:
        lookup_df = ranks_df.filter(F.col("column_name") == alias).select(
            F.col("value").alias(alias), "count", "rank"
        )
        complete_df = (
            join_lookup(complete_df, lookup_df, alias, "count")
            .withColumn(alias, column("rank"))
            .drop("rank")
        )
    stats = moments(complete_df, aliases)
    count = np.full(stats.covariance.shape, stats.count)
    return _matrices_to_df(df.sparkSession, cols, count, spearman=stats.correlation)


def label_correlations(stats: Moments, label_col: str) -> dict[str, float | None]:
    """Return each feature's correlation with the label, sorted by descending absolute value.

    If the feature or label is constant, the correlation is None and sorts last.
    """
    pearson = dict(
        zip(
            stats.names,
            map(_nan_to_none, stats.correlation[stats.names.index(label_col)]),
        )
    )
    del pearson[label_col]

    def sort_key(name: str) -> tuple[float, str]:
        return (
            math.inf if pearson[name] is None else -round(abs(pearson[name]), 9)
        ), name

    return {name: pearson[name] for name in sorted(pearson, key=sort_key)}


def correlated_features(
    stats: Moments, label_col: str, threshold: float = 0.6
) -> list[str]:
    """Return the features whose absolute correlation with the label exceeds `threshold`, strongest first."""
    return [
        name
        for name, pearson in label_correlations(stats, label_col).items()
        if abs(pearson or 0) > threshold
    ]


def unexplained_variance_ratios(stats: Moments) -> dict[str, float | None]:
    """Return 1 - R^2 (the reciprocal of the VIF) for each feature regressed on the others.

    The ratio is 0 for a linear combination of the other features and None for a constant feature.
    """
    non_constant_cols = [
        name for name, stddev in zip(stats.names, stats.deviation) if stddev > 0
    ]
    correlation = stats.of(non_constant_cols).correlation
    ratios = dict.fromkeys(stats.names)
    for i, name in enumerate(non_constant_cols):
        others = np.arange(len(non_constant_cols)) != i
        target_corr = correlation[others, i]
        ratio = (
            1
            - target_corr
            @ np.linalg.lstsq(
                correlation[np.ix_(others, others)], target_corr, rcond=1e-13
            )[0]
        )
        ratios[name] = 0.0 if ratio < PERFECT_FIT_TOLERANCE else min(float(ratio), 1.0)
    return ratios


def prune_collinear(
    stats: Moments, max_vif: float = 5.0, rule: Literal["highest", "name"] = "highest"
) -> PruningResult:
    """Drop one feature at a time until no variance inflation factor exceeds `max_vif`.

    Among features above the limit, rule `highest` drops the one with the largest VIF and rule `name`
    drops the one whose name sorts last.
    """
    remaining = list(stats.names)
    dropped = []
    while True:
        ratios = unexplained_variance_ratios(stats.of(remaining))
        vifs = {
            name: 1 / ratio if ratio else math.inf for name, ratio in ratios.items()
        }
        high_vif_cols = [name for name in remaining if vifs[name] > max_vif]
        if not high_vif_cols:
            return PruningResult(dropped, vifs)
        sort_key = {"highest": lambda name: (round(vifs[name], 6), name), "name": None}[
            rule
        ]
        dropped.append(max(high_vif_cols, key=sort_key))
        remaining.remove(dropped[-1])


def _nan_to_none(value: float) -> float | None:
    return None if math.isnan(value) else float(value)


def _matrices_to_df(
    spark: SparkSession, cols: Sequence[str], count: np.ndarray, **matrices
) -> DataFrame:
    rows = [
        (
            cols[i],
            cols[j],
            int(count[i, j]),
            *(_nan_to_none(matrix[i, j]) for matrix in matrices.values()),
        )
        for i, j in np.ndindex(count.shape)
    ]
    values_ddl = ", ".join(f"{name} double" for name in matrices)
    return create_local_df(
        spark, rows, f"column_a string, column_b string, n_rows bigint, {values_ddl}"
    )
