"""Class label utilities for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.errors import NoRowsError
from fitloom.functions.columns import column
from fitloom.runtime.bounded import collect_bounded

MAX_CLASSES = 1000


def class_sizes(df: DataFrame, label: str) -> dict:
    """Return the row count for each non-null label, sorted by label.

    Raises if there are no labels or more than `MAX_CLASSES`, which suggests a continuous column.
    """
    counts_df = (
        df.select(column(label).alias("label")).dropna().groupBy("label").count()
    )
    sizes = sorted(
        (row["label"], row["count"])
        for row in collect_bounded(counts_df, MAX_CLASSES, "classes")
    )
    if not sizes:
        raise NoRowsError
    return dict(sizes)


def class_labels(df: DataFrame, label: str) -> list:
    """Return the distinct non-null labels in sorted order."""
    return list(class_sizes(df, label))


def with_probabilities(
    df: DataFrame, probabilities: Column, classes: list
) -> DataFrame:
    """Add columns for the class `probabilities` and the `probability` of label 1 (0 if 1 is not in `classes`)."""
    positive_probability = (
        F.col("probabilities")[classes.index(1)] if 1 in classes else F.lit(0.0)
    )
    return df.withColumn("probabilities", probabilities).withColumn(
        "probability", positive_probability
    )
