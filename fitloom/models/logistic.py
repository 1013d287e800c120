"""Binary logistic regression with L1, L2 or elastic net penalties, and multinomial logistic regression."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml import classification
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.errors import NotConvergedError
from fitloom.functions.columns import column
from fitloom.functions.vectors import (
    class_index,
    linear_scores,
    sigmoid,
    softmax,
    argmax_class,
)
from fitloom.models.labels import class_labels
from fitloom.models.linear import LinearModel
from fitloom.models.newton import (
    PROBLEM_COLUMNS,
    LogLoss,
    Objective,
    fit_linear_classifiers,
)
from fitloom.models.selection import Trial, cross_validate_accuracy
from fitloom.runtime.batches import CachedRows, repartition_if_small
from fitloom.runtime.stages import Fitted, Learner


@dataclass
class LogisticModel(LinearModel):
    """Adds the `log_odds` and `probability` of label 1, and predicts 1 when the probability exceeds 0.5."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = dataset.withColumn("log_odds", self.score()).withColumn(
            "probability", sigmoid(F.col("log_odds"))
        )
        return scored_df.withColumn(
            self.output, (F.col("probability") > 0.5).cast("int")
        )

    @staticmethod
    def log_loss(label: str) -> Column:
        """Return the per-row log loss from `log_odds`, in a form that stays finite for extreme scores."""
        negative_margin = F.when(column(label) == 1, -1.0).otherwise(1.0) * F.col(
            "log_odds"
        )
        return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
            F.exp(-F.abs(negative_margin))
        )

    def penalty(self, l1_ratio: float) -> float:
        """Return the elastic net penalty on the model's coefficients."""
        return sum(
            l1_ratio * abs(weight) + (1 - l1_ratio) * weight**2 / 2
            for weight in self.coefficients
        )


@dataclass
class LogisticRegression(Learner):
    """Minimizes `cost * summed log loss` plus the penalty on the unscaled coefficients until convergence."""

    cost: float = 1.0
    l1_ratio: float = 0.0
    features: str = "features"
    label: str = "label"
    output: str = "prediction"

    def _fit(self, dataset: DataFrame) -> LogisticModel:
        return self.fit_each(dataset, [Objective(self.cost, self.l1_ratio)])[0]

    def fit_each(
        self, df: DataFrame, objectives: Sequence[Objective]
    ) -> list[LogisticModel]:
        """Fit one model per objective, sharing passes over the data."""
        weights = self._solve(df, F.lit(0), objectives)
        return [
            LogisticModel(row[:-1].tolist(), float(row[-1]), self.features, self.output)
            for row in weights
        ]

    def fit_variants(
        self, df: DataFrame, variants: Sequence["LogisticRegression"]
    ) -> list[LogisticModel]:
        """Fit several estimators, sharing passes if they differ from this one only in `cost` and `l1_ratio`."""
        if any(
            replace(variant, cost=self.cost, l1_ratio=self.l1_ratio) != self
            for variant in variants
        ):
            return [variant.fit(df) for variant in variants]
        return self.fit_each(
            df, [Objective(variant.cost, variant.l1_ratio) for variant in variants]
        )

    def cross_validate(
        self, df: DataFrame, folds: int, candidates: Sequence[dict]
    ) -> list[Trial]:
        """Compute the accuracy per `fold` for each candidate `cost` and `l1_ratio`, sharing passes over the data."""
        objectives = [
            Objective(**settings, held_out=fold)
            for fold in range(folds)
            for settings in candidates
        ]
        weights = self._solve(df, F.col("fold"), objectives).reshape(
            folds, len(candidates), -1
        )

        def predict(fold: int, vectors: np.ndarray) -> np.ndarray:
            return vectors @ weights[fold, :, :-1].T + weights[fold, :, -1] > 0

        return cross_validate_accuracy(
            df, self.features, self.label, candidates, predict
        )

    def _solve(
        self, df: DataFrame, fold: Column, objectives: Sequence[Objective]
    ) -> np.ndarray:
        sign = F.when(column(self.label) == 1, 1).otherwise(-1)
        train_df = df.filter(column(self.label).isNotNull()).select(
            F.lit(0), fold, sign, column(self.features)
        )
        with CachedRows(
            repartition_if_small(train_df.toDF(*PROBLEM_COLUMNS)),
            light=len(objectives) < 10,
        ) as rows:
            return fit_linear_classifiers(rows, 1, objectives, LogLoss())[0]


@dataclass
class SoftmaxRegression(Learner):
    """Multinomial logistic regression using MLlib. Minimizes `cost * summed cross-entropy + sum(w^2) / 2`.

    Raises `NotConvergedError` on reaching `max_iterations`. Disable `must_converge` to accept the unconverged fit.
    """

    cost: float = 1.0
    max_iterations: int = 5000
    tolerance: float = 1e-6
    must_converge: bool = True
    features: str = "features"
    label: str = "label"
    output: str = "prediction"

    def _fit(self, dataset: DataFrame) -> "SoftmaxModel":
        classes = class_labels(dataset, self.label)
        train_df = dataset.filter(column(self.label).isNotNull()).select(
            array_to_vector(column(self.features)).alias("features"),
            class_index(column(self.label), classes).alias("label"),
        )
        estimator = classification.LogisticRegression(
            family="multinomial",
            regParam=1 / (self.cost * train_df.count()),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        model = estimator.fit(train_df)
        if self.must_converge and model.summary.totalIterations >= self.max_iterations:
            raise NotConvergedError(
                f"Softmax regression did not converge in {self.max_iterations} iterations"
            )
        weights = model.coefficientMatrix.toArray()
        intercepts = np.nan_to_num(model.interceptVector.toArray())
        return SoftmaxModel(
            classes, weights.tolist(), intercepts.tolist(), self.features, self.output
        )


@dataclass
class SoftmaxModel(Fitted):
    """Adds the class `probabilities` and the most probable class."""

    classes: list
    weights: list[list[float]]
    intercepts: list[float]
    features: str
    output: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scores = linear_scores(self.features, self.weights, self.intercepts)
        output_cols = {
            "probabilities": softmax(F.col("_scores")),
            self.output: argmax_class(F.col("_scores"), self.classes),
        }
        return (
            dataset.withColumn("_scores", scores)
            .withColumns(output_cols)
            .drop("_scores")
        )
