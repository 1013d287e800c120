"""Boosted tree classifiers that upweight the rows misclassified by earlier trees."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import TypedDict

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.errors import NoRowsError
from fitloom.functions.columns import column
from fitloom.functions.vectors import (
    class_index,
    constant_vector,
    linear_score,
    argmax_class,
    total,
)
from fitloom.models.labels import class_labels
from fitloom.runtime.batches import (
    CachedRows,
    Partials,
    Summarizer,
    reduce_partitions,
    repartition_if_small,
    to_matrix,
)
from fitloom.runtime.bounded import collect_single_row
from fitloom.runtime.stages import Fitted, Learner
from fitloom.runtime.storage import materialize, release
from fitloom.trees.binning import Histogram, bin_matrix, binned, midpoints
from fitloom.trees.forest import DecisionTrees
from fitloom.trees.splits import NO_FEATURE, ROWS, TARGETS, Examples, SplitRule

_HISTOGRAM, _CHECKS = 0, 1
_ROOT = np.array([1])


class DecisionStump(TypedDict):
    """A decision tree with a single split. `left` and `right` are the predicted class indices."""

    feature: int
    threshold: float
    left: int
    right: int
    error: float
    weight: float
    held_out_accuracy: float | None


@dataclass
class BoostedTrees(Learner):
    """Boosts fully grown decision trees for binary classification with labels 1 and -1.

    A tree with weighted accuracy `a` gets weight `w = ln(a / (1 - a)) / 2`. Sample weights are then
    multiplied by `exp(w)` for misclassified rows and by `exp(-w)` for the rest. A tree with no
    training error gets weight 1 and stops training early.
    """

    trees: int = 3
    min_leaf_rows: int = 3
    features: str = "features"
    label: str = "label"
    output: str = "prediction"

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        estimator = DecisionTrees(
            min_leaf_rows=self.min_leaf_rows, weight="_weight", features=self.features
        )
        train_df = dataset.select(
            column(self.features),
            column(self.label).alias("label"),
            F.lit(1.0).alias("_weight"),
        )
        trees = []
        tree_weights = []
        previous_df = train_df
        while True:
            trees.append(replace(estimator, output=f"_vote{len(trees)}").fit(train_df))
            is_correct = (F.col(trees[-1].output) == F.col("label")).alias("_right")
            scored_df = materialize(
                trees[-1]
                .transform(train_df)
                .select(column(self.features), "label", "_weight", is_correct)
            )
            release(previous_df)
            accuracy, error = collect_single_row(
                scored_df.selectExpr(
                    "avg(if(_right, _weight, 0)) AS right",
                    "avg(if(_right, 0, _weight)) AS wrong",
                )
            ).values()
            tree_weights.append(math.log(accuracy / error) / 2 if error else 1.0)
            if not error or len(trees) == self.trees:
                release(scored_df)
                return PipelineModel(
                    [
                        *trees,
                        WeightedVote(
                            [tree.output for tree in trees], tree_weights, self.output
                        ),
                    ]
                )
            # After renormalising, correctly classified and misclassified rows each carry half of the total weight.
            factor = F.when(F.col("_right"), 0.5 / accuracy).otherwise(0.5 / error)
            previous_df = scored_df
            train_df = scored_df.withColumn("_weight", F.col("_weight") * factor)


@dataclass
class WeightedVote(Fitted):
    """Combines 1/-1 prediction columns into `votes`, then adds their weighted `score` and its sign (0 maps to -1)."""

    columns: list[str]
    weights: list[float]
    output: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        votes_df = dataset.withColumn(
            "votes", F.array(*map(column, self.columns))
        ).drop(*self.columns)
        scored_df = votes_df.withColumn("score", linear_score("votes", self.weights))
        return scored_df.withColumn(
            self.output, F.when(F.col("score") > 0, 1).otherwise(-1)
        )


@dataclass
class AdaBoost(Learner):
    """Multiclass AdaBoost (SAMME; Zhu et al., 2009) with decision stumps chosen by weighted Gini impurity.

    Sample weights are never stored. All stumps on a feature are summed into a per-bin lookup table, so each
    pass recomputes a row's weight at a fixed cost and the cached rows never change. Rows flagged by the
    boolean `held_out` column are excluded from training and used to measure accuracy after each stump.

    Each feature is discretised into at most `bins` bins. Splits are exact if it has at most that many distinct values.
    """

    stumps: int = 100
    held_out: str | None = None
    bins: int = 256
    features: str = "features"
    label: str = "label"
    output: str = "prediction"

    def _fit(self, dataset: DataFrame) -> "StumpVote":
        is_held_out = column(self.held_out) if self.held_out else F.lit(False)
        labelled_df = dataset.filter(column(self.label).isNotNull())
        classes = class_labels(labelled_df, self.label)
        thresholds = _candidate_thresholds(
            labelled_df.filter(~is_held_out).select(column(self.features)), self.bins
        )
        n_features = len(thresholds)
        rule = SplitRule(
            "gini",
            n_features,
            len(classes),
            max_depth=1,
            min_leaf_rows=1,
            features_per_split=n_features,
            seed=0,
        )
        label_index = class_index(column(self.label), classes)
        examples_df = labelled_df.select(
            binned(self.features, thresholds), label_index, is_held_out
        )
        bin_scores = np.zeros((*thresholds.shape, len(classes)))
        log_scale = 0.0
        stumps = []
        with CachedRows(
            repartition_if_small(examples_df.toDF("bins", "label", "held_out")),
            light=True,
        ) as rows:
            while True:
                stats = rows.reduce(
                    _make_weight_summarizer(rule, bin_scores, log_scale)
                )
                if stumps:
                    n_held_out, n_correct = stats[_CHECKS]
                    stumps[-1]["held_out_accuracy"] = (
                        float(n_correct / n_held_out) if n_held_out else None
                    )
                if len(stumps) == self.stumps or (stumps and not stumps[-1]["error"]):
                    break
                stump, last_left_bin, total_weight = _find_best_stump(
                    rule, stats[_HISTOGRAM], thresholds
                )
                if stump["error"] and stump["error"] >= 1 - 1 / len(classes) - 1e-12:
                    break
                bin_scores[
                    stump["feature"], : last_left_bin + 1, stump["left"]
                ] += stump["weight"]
                bin_scores[
                    stump["feature"], last_left_bin + 1 :, stump["right"]
                ] += stump["weight"]
                log_scale -= math.log(total_weight)
                stumps.append(stump)
        return StumpVote(classes, stumps, self.features, self.output)


@dataclass
class StumpVote(Fitted):
    """Predicts the class with the highest total stump weight, breaking ties by the smallest label."""

    classes: list
    stumps: list[DecisionStump]
    features: str
    output: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feature, threshold, left, right, weight = (
            constant_vector(stump[name] for stump in self.stumps)
            for name in ("feature", "threshold", "left", "right", "weight")
        )
        values = F.transform(
            feature, lambda feature_idx: column(self.features)[feature_idx.cast("int")]
        )
        votes = F.transform(
            values,
            lambda value, i: F.when(value <= threshold[i], left[i]).otherwise(right[i]),
        )
        class_scores = F.transform(
            F.sequence(F.lit(0), F.lit(len(self.classes) - 1)),
            lambda class_idx: total(
                F.zip_with(
                    "_choices",
                    weight,
                    lambda vote, w: (vote == class_idx).cast("int") * w,
                )
            ),
        )
        scored_df = dataset.withColumn("_choices", votes).withColumn(
            "_support", class_scores
        )
        return scored_df.withColumn(
            self.output, argmax_class(F.col("_support"), self.classes)
        ).drop("_choices", "_support")


def _candidate_thresholds(features_df: DataFrame, max_bins: int) -> np.ndarray:
    """Return the midpoints between adjacent bins for each feature, padded with infinity."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Partials:
        for batch in batches:
            values = np.sort(to_matrix(batch[0]).T).ravel()
            feature_indices = np.arange(len(values)) // len(batch)
            batch_histogram = Histogram(
                feature_indices,
                values,
                values,
                np.zeros(len(values)),
                np.ones((len(values), 1)),
            )
            yield _HISTOGRAM, batch_histogram.coarsened(max_bins).packed()

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            Histogram.unpacked(left)
            .merged(Histogram.unpacked(right), max_bins)
            .packed()
        )

    stats = reduce_partitions(features_df, summarize, merge)
    if not stats:
        raise NoRowsError
    histogram = Histogram.unpacked(stats[_HISTOGRAM])
    bins_per_feature = np.bincount(histogram.group)
    thresholds = np.full((len(bins_per_feature), bins_per_feature.max()), np.inf)
    for feature, n_bins in enumerate(bins_per_feature):
        mask = histogram.group == feature
        thresholds[feature, : n_bins - 1] = midpoints(
            histogram.high[mask][:-1], histogram.low[mask][1:]
        )
    return thresholds


def _make_weight_summarizer(
    rule: SplitRule, bin_scores: np.ndarray, log_scale: float
) -> Summarizer:
    """Build a summarizer that yields weighted histograms and the counts for held-out accuracy.

    `bin_scores` holds the accumulated stump weights, indexed by feature, bin and class.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Partials:
        for batch in batches:
            bins = bin_matrix(batch["bins"], *bin_scores.shape[:2])
            labels = batch["label"].to_numpy()
            is_held_out = batch["held_out"].to_numpy(zero_copy_only=False)
            class_scores = sum(
                scores.take(bin_indices, axis=0)
                for scores, bin_indices in zip(bin_scores, bins.T)
            )
            weights = np.exp(
                np.where(
                    is_held_out,
                    -np.inf,
                    log_scale - class_scores[np.arange(len(labels)), labels],
                )
            )
            examples = Examples(
                np.arange(bin_scores.shape[1]), bins, labels, weights, ~is_held_out
            )
            sparse_histogram = rule.histogram(
                _ROOT, np.zeros(len(labels), np.intp), examples
            )
            totals = np.zeros((*bin_scores.shape[:2], 2 + rule.targets))
            totals[sparse_histogram.group, sparse_histogram.low] = (
                sparse_histogram.totals
            )
            yield _HISTOGRAM, totals
            yield _CHECKS, np.array(
                [
                    is_held_out.sum(),
                    (class_scores.argmax(axis=1) == labels)[is_held_out].sum(),
                ]
            )

    return summarize


def _find_best_stump(
    rule: SplitRule, totals: np.ndarray, thresholds: np.ndarray
) -> tuple[DecisionStump, int, float]:
    """Return the best stump, the last bin in its left branch, and the total sample weight."""
    features, bins = np.nonzero(totals[..., ROWS])
    histogram = Histogram(
        features, bins, bins, np.zeros(len(bins)), totals[features, bins]
    )
    feature, bin_threshold, left, right = (
        values[0] for values in rule.choose(_ROOT, histogram)
    )
    last_left_bin = int(bin_threshold)
    leaf_weights = np.array([left[TARGETS], right[TARGETS]])
    if feature == NO_FEATURE:
        feature = 0
        last_left_bin = 0
        leaf_weights = np.tile(leaf_weights.mean(axis=0), (2, 1))
    error = float(np.sort(leaf_weights)[:, :-1].sum() / leaf_weights.sum())
    stump = {
        "feature": int(feature),
        "threshold": float(np.nan_to_num(thresholds[feature, last_left_bin])),
        "left": int(leaf_weights[0].argmax()),
        "right": int(leaf_weights[1].argmax()),
        "error": error,
        "weight": math.log((1 - error) / error * (rule.targets - 1)) if error else 1.0,
        "held_out_accuracy": None,
    }
    return stump, last_left_bin, float(leaf_weights.sum())
