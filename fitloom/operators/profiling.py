"""Data profiling: missing values, summary statistics, value counts, and box plot and histogram statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.functions.columns import column, columns, nan_to_null, quote_identifier
from fitloom.operators.order_statistics import MAX_GROUPS, quantiles
from fitloom.operators.ranking import with_running_totals
from fitloom.runtime.bounded import collect_bounded, join_local, create_local_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Values within this tolerance of an outlier fence or a bin edge are treated as equal to it.
_EDGE_TOLERANCE = 1e-9


def unpivot_columns(
    df: DataFrame,
    names: Sequence[str],
    id_cols: Sequence[str] = (),
    as_type: str = "double",
) -> DataFrame:
    """Unpivot columns into `(column_name, value)` rows, converting NaN to null."""
    typed_df = df.select(
        *columns(id_cols),
        *[nan_to_null(df, name).cast(as_type).alias(name) for name in names],
    )
    return typed_df.unpivot(columns(id_cols), columns(names), "column_name", "value")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, and missing and non-missing counts."""
    counts_df = df.agg(
        F.count("*").alias("n_rows"),
        F.array(*[F.count(nan_to_null(df, name)) for name in df.columns]).alias(
            "counts"
        ),
    )
    exploded_df = counts_df.select(
        "n_rows", F.posexplode("counts").alias("place", "n_present")
    )
    names, types = zip(*df.dtypes)
    return exploded_df.select(
        F.get(F.lit(list(names)), "place").alias("column_name"),
        (F.col("place") + 1).alias("column_no"),
        F.get(F.lit(list(types)), "place").alias("data_type"),
        "n_rows",
        (F.col("n_rows") - F.col("n_present")).alias("n_missing"),
        "n_present",
    )


def describe(
    df: DataFrame, names: Sequence[str], by: Sequence[str] = (), sample_std: bool = True
) -> DataFrame:
    """Compute count, mean, sample or population standard deviation, min, max and exact quartiles per group and column."""
    statistics = {
        "n_values": F.count,
        "mean_value": F.avg,
        "std_value": F.stddev_samp if sample_std else F.stddev_pop,
        "min_value": F.min,
        "max_value": F.max,
    }
    summary_df = quantiles(df, names, QUARTILES, by, statistics)
    return summary_df.select(
        *columns(by), "column_name", *list(statistics)[:-1], *QUARTILES, "max_value"
    )


def approximate_quartiles(
    df: DataFrame, names: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute quartiles within `rank_error` of their true rank, plus exact count, min and max, in one scan."""
    # Merging many sketches loses precision, so each is built with half the allowed error.
    accuracy = round(2 / rank_error)
    summaries = []
    for name in names:
        value = nan_to_null(df, name).cast("double")
        summaries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(value).alias("n_values"),
                F.min(value).alias("min_value"),
                F.percentile_approx(value, list(QUARTILES.values()), accuracy).alias(
                    "quartiles"
                ),
                F.max(value).alias("max_value"),
            )
        )
    summary_df = df.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )
    quartiles = [F.get("quartiles", i).alias(name) for i, name in enumerate(QUARTILES)]
    return summary_df.select(
        "column_name", "n_values", "min_value", *quartiles, "max_value"
    )


def value_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the count, share and frequency rank of each non-null value per column.

    Values are cast to strings, and ties are broken by string order.
    """
    values_df = unpivot_columns(df, names, as_type="string").filter(
        F.col("value").isNotNull()
    )
    counts_df = values_df.groupBy("column_name", F.col("value").alias("category")).agg(
        F.count("*").alias("n_rows")
    )
    sum_exprs = {"frequency_rank": F.lit(1), "counted": F.col("n_rows")}
    ranked_df = with_running_totals(
        counts_df, [F.desc("n_rows"), F.asc("category")], sum_exprs, ["column_name"]
    )
    fraction = F.col("n_rows") / F.col("counted_total")
    return ranked_df.select(
        "column_name", "category", "n_rows", fraction.alias("share"), "frequency_rank"
    )


def class_balance(df: DataFrame, label: str, split: str = "split") -> DataFrame:
    """Compute the share of rows with label 1 per split, plus an overall row with split `all`."""
    counts_df = df.groupBy(column(split).alias("split")).agg(
        F.count(column(label)).alias("n"),
        F.count_if(column(label) == 1).alias("positives"),
    )
    totals_df = counts_df.rollup("split").agg(
        F.sum("n").alias("n_rows"),
        F.try_divide(F.sum("positives"), F.sum("n")).alias("positive_share"),
    )
    return totals_df.fillna({"split": "all"})


def box_plot_stats(
    df: DataFrame, names: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count per column.

    Outliers lie more than `iqr_multiplier` times the interquartile range below Q1 or above Q3.
    """
    values_df = unpivot_columns(df, names)
    quartiles_df = quantiles(df, names, {"q1": 0.25, "q2": 0.5, "q3": 0.75})
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = iqr_multiplier * (q3 - q1) + _EDGE_TOLERANCE
    is_inlier = value.between(q1 - margin, q3 + margin)
    # The quartiles are safe to broadcast: there is only one row per requested column.
    tail_stats_df = (
        values_df.join(F.broadcast(quartiles_df), "column_name")
        .groupBy("column_name")
        .agg(
            F.min(F.when(is_inlier, value)).alias("lowest"),
            F.max(F.when(is_inlier, value)).alias("highest"),
            F.count_if(~is_inlier).alias("n_outliers"),
        )
    )
    whiskers = [
        F.least("lowest", q1).alias("whisker_low"),
        F.greatest("highest", q3).alias("whisker_high"),
    ]
    names_df = create_local_df(df.sparkSession, zip(names), "column_name string")
    stats_df = names_df.join(quartiles_df, "column_name", "left").join(
        tail_stats_df, "column_name", "left"
    )
    return stats_df.select(
        *quartiles_df.columns, *whiskers, F.zeroifnull("n_outliers").alias("n_outliers")
    )


def histograms_by_class(
    df: DataFrame, names: Sequence[str], label: str, bins: int = 40
) -> DataFrame:
    """Compute an equal-width histogram per column and class over that class's range, including empty bins."""
    by = ["column_name", label]
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    values_df = unpivot_columns(
        df.filter(column(label).isNotNull()), names, [label]
    ).filter(value.isNotNull())
    padding = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    bounds_df = values_df.groupBy(columns(by)).agg(
        F.min(value) - padding, F.max(value) + padding
    )
    bounds = [
        list(row.values())
        for row in collect_bounded(bounds_df, MAX_GROUPS, "histograms")
    ]
    joined_df = join_local(
        values_df, by, bounds, StructType.fromDDL("low double, high double")
    )
    bin_index = F.least(
        F.lit(bins - 1), F.floor(bins * (value - low) / (high - low) + _EDGE_TOLERANCE)
    )
    counts_df = joined_df.groupBy(
        *columns(by), low, high, bin_index.cast("int").alias("bin")
    ).count()
    histograms_df = counts_df.groupBy(*columns(by), low, high).agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
    )
    return histograms_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        *columns(by),
        "bin",
        (low + F.col("bin") * (high - low) / bins).alias("bin_low"),
        (low + (F.col("bin") + 1) * (high - low) / bins).alias("bin_high"),
        F.zeroifnull(F.try_element_at("counts", F.col("bin"))).alias("n_values"),
    )


def first_values(
    df: DataFrame, names: Sequence[str], by: Sequence[str], order_by: str
) -> DataFrame:
    """Return `n_rows` and each column's first non-missing value per group, taking the smallest value on ties."""
    first_exprs = []
    for name in names:
        value = nan_to_null(df, name)
        earliest = F.min(
            F.when(value.isNotNull(), F.struct(column(order_by), value.alias("value")))
        )
        first_exprs.append(earliest["value"].alias(name))
    return df.groupBy(columns(by)).agg(F.count("*").alias("n_rows"), *first_exprs)


def pivot_means(
    df: DataFrame,
    names: Sequence[str],
    index_col: str,
    index_values: Sequence,
    pivot_col: str,
    pivot_values: Sequence,
) -> DataFrame:
    """Build a pivot table of means for each named column, with `index_values` as rows and `pivot_values` as columns."""
    means_df = df.groupBy(column(index_col), column(pivot_col)).agg(
        *[F.avg(nan_to_null(df, n)).alias(n) for n in names]
    )
    index_df = create_local_df(
        df.sparkSession, zip(index_values), StructType([df.schema[index_col]])
    )
    long_df = unpivot_columns(
        means_df.unionByName(index_df, allowMissingColumns=True),
        names,
        [index_col, pivot_col],
    )
    return (
        long_df.groupBy("column_name", column(index_col))
        .pivot(quote_identifier(pivot_col), list(pivot_values))
        .agg(F.max("value"))
    )
