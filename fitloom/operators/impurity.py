"""Class impurity (Gini and entropy) per group, and information gain per column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.columns import column, columns
from fitloom.operators.profiling import unpivot_columns


def class_impurity(
    df: DataFrame, label_col: str, by: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Return `n_rows`, `gini` and base-2 `entropy` of the label per group.

    For pre-aggregated input, pass the row counts as `weight`.
    """
    count_expr = F.count("*") if weight is None else F.sum(weight)
    counts_df = (
        df.groupBy(*columns(by), column(label_col))
        .agg(count_expr.alias("_n"))
        .filter(F.col("_n") > 0)
    )
    count = F.col("_n").cast("double")
    total = F.sum("_n").cast("double")
    entropy = (total * F.log2(total) - F.sum(count * F.log2(count))) / total
    return counts_df.groupBy(columns(by)).agg(
        F.sum("_n").alias("n_rows"),
        (1 - F.sum(count * count) / (total * total)).alias("gini"),
        entropy.alias("entropy"),
    )


def information_gain(df: DataFrame, cols: Sequence[str], label_col: str) -> DataFrame:
    """Return the impurity of each category in each column, along with the column's `information_gain`."""
    unpivoted_df = (
        unpivot_columns(df, cols, [label_col], "string")
        .withColumnRenamed("value", "category")
        .dropna()
    )
    counts_df = unpivoted_df.groupBy(
        "column_name", "category", column(label_col)
    ).count()
    category_df = class_impurity(
        counts_df, label_col, ["column_name", "category"], F.col("count")
    )
    prior_df = class_impurity(counts_df, label_col, ["column_name"], F.col("count"))
    conditional_df = category_df.groupBy("column_name").agg(
        (F.sum(F.col("entropy") * F.col("n_rows")) / F.sum("n_rows")).alias("remaining")
    )
    gain = F.greatest(F.col("entropy") - F.col("remaining"), F.lit(0.0)).alias(
        "information_gain"
    )
    # The gains are safe to broadcast: there is only one row per input column.
    return category_df.join(
        F.broadcast(
            prior_df.join(conditional_df, "column_name").select("column_name", gain)
        ),
        "column_name",
    )
