"""Linear classifiers for high-cardinality features, with one coefficient for each of up to millions of categories.

With logistic loss and an L2 penalty, most coefficients are fitted on the executors. Other configurations use MLlib's
quasi-Newton solvers, which hold several full coefficient vectors on the driver. Scoring joins against a table of the
fitted coefficients, so the cost per row is proportional to its number of columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.ml import classification
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.errors import NoRowsError, NotConvergedError
from fitloom.functions.columns import column, columns
from fitloom.functions.vectors import linear_score, sigmoid, total
from fitloom.models.sparse_logistic import MAX_COMMON, fit_sparse_logistic
from fitloom.operators.sparse_encoding import (
    SparseEncoder,
    SparseIndicators,
    with_category_values,
)
from fitloom.runtime.bounded import create_local_df, collect_single_row
from fitloom.runtime.stages import Fitted, Learner
from fitloom.runtime.storage import materialize, release

_SOLVERS = {
    "logistic": classification.LogisticRegression,
    "hinge": classification.LinearSVC,
}

# Gradients are summed over all rows, so they need a looser tolerance than a relative-change criterion.
_SLOPE_TOLERANCES = 100


@dataclass
class WideClassifier(Learner):
    """A binary classifier (label 1 vs. rest) on optional dense `features` and unscaled one-hot `categorical` columns.

    Minimises `cost * summed loss + r * sum(|w|) + (1 - r) * sum(w^2) / 2`, with the intercept unpenalised. A nonzero
    `l1_ratio` r requires logistic loss and shrinks the coefficients of uninformative categories to exactly 0.
    Exceeding `max_coefficients` or the broadcast limit raises an error; categories are never dropped or merged.
    """

    categorical: Sequence[str]
    loss: Literal["logistic", "hinge"] = "logistic"
    cost: float = 1.0
    l1_ratio: float = 0.0
    tolerance: float = 1e-9
    max_iterations: int = 5000
    max_coefficients: int | None = None
    features: str | None = "features"
    label: str = "label"
    output: str = "prediction"

    def _fit(self, dataset: DataFrame) -> "WideModel":
        if not 0 <= self.l1_ratio <= 1 or (self.l1_ratio and self.loss != "logistic"):
            raise ValueError(
                "l1_ratio must lie between 0 and 1, and be 0 unless the loss is logistic"
            )
        input_cols = dict.fromkeys(
            filter(None, [self.label, self.features, *self.categorical])
        )
        labelled_df = materialize(
            dataset.filter(column(self.label).isNotNull()).select(columns(input_cols))
        )
        num_rows, num_positives = collect_single_row(
            labelled_df.agg(F.count("*"), F.count_if(column(self.label) == 1))
        ).values()
        if not num_rows:
            raise NoRowsError
        indicators = SparseEncoder(self.categorical, self.features, "_sparse").fit(
            labelled_df
        )
        use_partitioned_solver = (
            self.loss == "logistic"
            and not self.l1_ratio
            and 0 < num_positives < num_rows
        )
        max_coefficients = self.max_coefficients or (
            np.inf if use_partitioned_solver else MAX_COMMON
        )
        if indicators.size > max_coefficients:
            raise ValueError(
                f"{indicators.size} coefficients exceed max_coefficients, {max_coefficients}"
            )

        if use_partitioned_solver:
            tolerance = _SLOPE_TOLERANCES * self.tolerance
            result = fit_sparse_logistic(
                labelled_df,
                indicators,
                self.label,
                self.cost,
                tolerance,
                self.max_iterations,
            )
        else:
            result = self._fit_by_mllib(labelled_df, indicators, num_rows)
        release(labelled_df, indicators.categories)
        categories_df, dense_coefficients, intercept = result
        return WideModel(
            categories_df,
            list(self.categorical),
            dense_coefficients,
            intercept,
            self.loss,
            self.features,
            self.output,
        )

    def _fit_by_mllib(
        self, labelled_df: DataFrame, indicators: SparseIndicators, num_rows: int
    ) -> tuple[DataFrame, list[float], float]:
        encoded_df = indicators.transform(labelled_df).select(
            "_sparse", (column(self.label) == 1).cast("double")
        )
        train_df = materialize(encoded_df.toDF("features", "label"))
        params = {
            "standardization": False,
            "maxIter": self.max_iterations,
            "tol": self.tolerance,
        }
        params |= {"elasticNetParam": self.l1_ratio} if self.l1_ratio else {}
        solver = _SOLVERS[self.loss](regParam=1 / (self.cost * num_rows), **params)
        model = solver.fit(train_df)
        summary = model.summary() if self.loss == "hinge" else model.summary
        if summary.totalIterations >= self.max_iterations:
            raise NotConvergedError(
                f"The {self.loss} fit did not converge in {self.max_iterations} iterations"
            )

        weights = model.coefficients.toArray()
        weights_table = pa.table(
            {"position": np.arange(len(weights)), "coefficient": weights}
        )
        categories_df = materialize(
            indicators.categories.join(
                labelled_df.sparkSession.createDataFrame(weights_table), "position"
            )
        )
        release(train_df)
        return categories_df, weights[: indicators.dense].tolist(), model.intercept


@dataclass
class WideModel(Fitted):
    """Adds the signed `decision` value and the prediction; a logistic model also adds the `probability` of label 1.

    Null and unseen categories contribute zero to the decision value.
    """

    categories: DataFrame
    categorical: list[str]
    dense_coefficients: list[float]
    intercept: float
    loss: str
    features: str | None
    output: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        joined_df = with_category_values(
            dataset, self.categorical, self.categories, "coefficient", "decision"
        )
        dense_score = (
            linear_score(self.features, self.dense_coefficients)
            if self.dense_coefficients
            else 0.0
        )
        scored_df = joined_df.withColumn(
            "decision", total(F.col("decision")) + dense_score + self.intercept
        )
        if self.loss == "hinge":
            return scored_df.withColumn(
                self.output, (F.col("decision") > 0).cast("int")
            )
        scored_df = scored_df.withColumn("probability", sigmoid(F.col("decision")))
        return scored_df.withColumn(
            self.output, (F.col("probability") > 0.5).cast("int")
        )

    def feature_count(self) -> int:
        """Return the total number of dense features and indicators."""
        return len(self.dense_coefficients) + self.categories.count()

    def coefficient_table(self, dense_names: Sequence[str] = ()) -> DataFrame:
        """Return a DataFrame with the intercept and the `position` and `coefficient` of each `feature`.

        Indicator features are named `<column>_<value>`.
        """
        dense_rows = [
            (position, *pair)
            for position, pair in enumerate(
                zip(dense_names, self.dense_coefficients, strict=True)
            )
        ]
        schema = "position bigint, feature string, coefficient double"
        dense_df = create_local_df(
            self.categories.sparkSession,
            [(None, "intercept", self.intercept), *dense_rows],
            schema,
        )
        feature_name = F.concat_ws(
            "_",
            F.get(F.lit(self.categorical).cast("array<string>"), "column_no"),
            "category",
        )
        return dense_df.union(
            self.categories.select("position", feature_name, "coefficient")
        )
