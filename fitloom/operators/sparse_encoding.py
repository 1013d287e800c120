"""Sparse one-hot encoding for high-cardinality columns. The category lookup table is kept as a DataFrame."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.functions.columns import column
from fitloom.operators.projection import require_columns
from fitloom.operators.ranking import with_row_numbers
from fitloom.runtime.bounded import join_lookup, collect_single_row
from fitloom.runtime.stages import Fitted, Learner
from fitloom.runtime.storage import materialize


@dataclass
class SparseEncoder(Learner):
    """One-hot encodes each column's values as strings, placing the indicators after any dense `features`."""

    columns: Sequence[str]
    features: str | None = None
    output: str = "sparse_features"

    def _fit(self, dataset: DataFrame) -> "SparseIndicators":
        require_columns(dataset, self.columns)
        n_dense = 0
        if self.features:
            n_dense = (
                collect_single_row(
                    dataset.agg(
                        F.max(F.array_size(column(self.features))).alias("width")
                    )
                )["width"]
                or 0
            )
        string_values = F.array(
            *[column(name).cast("string") for name in self.columns]
        ).cast("array<string>")
        values_df = dataset.select(
            F.posexplode(string_values).alias("column_no", "category")
        ).dropna()
        counts_df = values_df.groupBy("column_no", "category").agg(
            F.count("*").alias("n_rows")
        )
        numbered_df = with_row_numbers(
            counts_df, [F.col("column_no"), F.col("category")]
        )
        categories_df = materialize(
            numbered_df.select(
                *counts_df.columns, (n_dense + F.col("row_no") - 1).alias("position")
            )
        )
        size = n_dense + categories_df.count()
        return SparseIndicators(
            categories_df, list(self.columns), self.features, n_dense, size, self.output
        )


@dataclass
class SparseIndicators(Fitted):
    """Adds an MLlib sparse vector of length `size`: the `dense` features followed by the one-hot indicators.

    Null and unseen values set no indicator. `categories` maps each `category` to its vector `position`, assigned in
    order of `column_no` and then by code point.
    """

    categories: DataFrame
    columns: list[str]
    features: str | None
    dense: int
    size: int
    output: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indexed_df = with_category_values(
            dataset, self.columns, self.categories, "position", self.output
        )
        indices = column(self.output).cast("array<int>")
        values = F.array_repeat(F.lit(1.0), F.size(indices))
        if self.dense:
            indices = F.concat(F.sequence(F.lit(0), F.lit(self.dense - 1)), indices)
            values = F.concat(column(self.features).cast("array<double>"), values)
        return indexed_df.withColumn(
            self.output, sparse_vector(self.size, indices, values)
        )


def with_category_values(
    df: DataFrame,
    names: Sequence[str],
    lookup_df: DataFrame,
    value_col: str,
    output: str,
) -> DataFrame:
    """Look up `value_col` for each of a row's categories and add the non-null matches as an array column.

    `lookup_df` must also contain `column_no`, `category` and `n_rows`.
    """
    match_cols = [f"_found{i}" for i in range(len(names))]
    for i, name in enumerate(names):
        categories_df = lookup_df.filter(F.col("column_no") == i).select(
            "category", value_col, "n_rows"
        )
        keyed_df = df.withColumn("_category", column(name).cast("string"))
        df = join_lookup(
            keyed_df,
            categories_df.toDF("_category", match_cols[i], "n_rows"),
            "_category",
            "n_rows",
        ).drop("_category")
    values = F.array(*match_cols).cast(
        f"array<{lookup_df.schema[value_col].dataType.simpleString()}>"
    )
    return df.withColumn(output, F.array_compact(values)).drop(*match_cols)


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector from ascending indices and their values.

    Spark cannot cast to `VectorUDT` but can parse it, so the struct is round-tripped through JSON.
    """
    fields = (
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return F.from_json(
        F.to_json(F.struct(F.struct(*fields).alias("v"))),
        StructType().add("v", VectorUDT()),
    )["v"]
