"""k-nearest neighbours classification. One search at the largest `k` is reused for every smaller `k`."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fitloom.errors import NoRowsError
from fitloom.functions.columns import column, columns
from fitloom.models.selection import MAX_FOLDS, Trial, grid
from fitloom.operators.distances import DECIMALS
from fitloom.operators.metrics import accuracy
from fitloom.operators.neighbours import NeighbourJoin
from fitloom.operators.tiles import LIST_KEY
from fitloom.runtime.bounded import collect_bounded
from fitloom.runtime.stages import Fitted, Learner


@dataclass
class NearestNeighbours(Learner):
    """A k-NN classifier with `uniform` or inverse `distance` vote weighting.

    With `distance` weighting, only exact matches vote if there are any. Ties go to the smaller label. `key` is a unique
    integer column.
    """

    key: str
    k: int = 5
    metric: str = "euclidean"
    weighting: str = "uniform"
    features: str = "features"
    label: str = "label"
    output: str = "prediction"

    def _fit(self, dataset: DataFrame) -> "NeighbourModel":
        examples = dataset.select(
            columns([self.key, self.features, self.label])
        ).filter(column(self.label).isNotNull())
        if examples.isEmpty():
            raise NoRowsError
        return NeighbourModel(
            examples, self.k, self.metric, self.weighting, self.output
        )

    def cross_validate(
        self,
        folds_df: DataFrame,
        metrics: Sequence[str],
        ks: Sequence[int],
        weightings: Sequence[str],
    ) -> list[Trial]:
        """Compute the accuracy per `fold` of every hyperparameter combination from a single neighbour search."""
        join = NeighbourJoin(
            self.key, max(ks), metrics, self.features, self.label, "fold"
        )
        votes = neighbour_votes(
            join.exact_lists(folds_df, folds_df), max(ks), weightings
        ).filter(F.col("k").isin(*ks))
        accuracies = votes.groupBy("metric", "k", "weighting", "fold").agg(
            accuracy().alias("accuracy")
        )
        candidates = grid(metric=metrics, k=ks, weighting=weightings)
        scores = defaultdict(list)
        rows = collect_bounded(accuracies, len(candidates) * MAX_FOLDS, "fold scores")
        if not rows:
            raise NoRowsError("There are no rows in two different folds")
        for row in sorted(rows, key=lambda row: row["fold"]):
            scores[row["metric"], row["k"], row["weighting"]].append(row["accuracy"])
        return [Trial(params, scores[tuple(params.values())]) for params in candidates]

    def cross_validate_each(
        self, folds_df: DataFrame, candidates: Sequence[dict]
    ) -> list[Trial]:
        """Cross-validate a list of hyperparameter candidates that need not form a full grid."""
        defaults = {"metric": self.metric, "k": self.k, "weighting": self.weighting}
        combinations = [tuple((defaults | params).values()) for params in candidates]
        trials = self.cross_validate(
            folds_df, *[sorted(set(choices)) for choices in zip(*combinations)]
        )
        scores = {tuple(trial.settings.values()): trial.scores for trial in trials}
        return [
            Trial(params, scores[combination])
            for params, combination in zip(candidates, combinations)
        ]


@dataclass
class NeighbourModel(Fitted):
    """A fitted k-NN model that adds the predicted label. `examples` holds the training keys, features and labels."""

    examples: DataFrame
    k: int
    metric: str
    weighting: str
    output: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        key, features, label = self.examples.columns
        neighbours = NeighbourJoin(
            key, self.k, [self.metric], features, label
        ).exact_lists(dataset, self.examples)
        predictions = neighbour_votes(neighbours, self.k, [self.weighting]).filter(
            F.col("k") == self.k
        )
        return dataset.join(
            predictions.select("id", "prediction").toDF(key, self.output), key, "left"
        )


def neighbour_votes(
    neighbours_df: DataFrame, max_k: int, weightings: Sequence[str]
) -> DataFrame:
    """Return the `prediction` for each query, `metric`, `weighting` and `k` up to `max_k`, from its `neighbours`."""
    label_type = (
        neighbours_df.schema["neighbours"]
        .dataType.elementType["neighbour_label"]
        .dataType
    )

    def predict_labels(weighting: str) -> Column:
        @F.arrow_udf(ArrayType(label_type))
        def vote(labels: pa.Array, distances: pa.Array) -> pa.Array:
            return _predict_per_k(labels, distances, max_k, weighting)

        return vote("neighbours.neighbour_label", "neighbours.rounded").alias(weighting)

    wide_df = neighbours_df.select(*LIST_KEY, *map(predict_labels, weightings))
    long_df = wide_df.unpivot(list(LIST_KEY), list(weightings), "weighting", "verdicts")
    per_k_df = long_df.select(
        *LIST_KEY,
        "weighting",
        F.posexplode_outer("verdicts").alias("place", "prediction")
    )
    return per_k_df.select(
        *LIST_KEY, (F.col("place") + 1).alias("k"), "weighting", "prediction"
    )


def _predict_per_k(
    labels: pa.ListArray, distances: pa.ListArray, max_k: int, weighting: str
) -> pa.ListArray:
    """Predict each query's label for every `k` up to `max_k`.

    Vote totals never decrease as neighbours are added, so the prediction at `k` is the label with the running maximum.
    A query with fewer than `max_k` neighbours repeats its last prediction for every larger `k`.
    """
    sizes = labels.value_lengths().to_numpy()
    ranks = np.arange(max_k)[:, None]
    indices = sizes.cumsum() - sizes + np.minimum(ranks, sizes - 1)
    label_codes = pc.rank(
        labels.flatten(), null_placement="at_start", tiebreaker="dense"
    ).to_numpy()[indices]
    dists = distances.flatten().to_numpy()[indices]
    inverse_dists = np.divide(1, dists, out=1.0 * (dists == 0), where=dists[0] != 0)
    weights = {"uniform": 1.0, "distance": inverse_dists}[weighting] * (ranks < sizes)
    vote_totals = np.zeros(indices.shape)
    for rank in range(max_k):
        vote_totals[rank:] += weights[rank] * (label_codes[rank:] == label_codes[rank])
    vote_totals = vote_totals.round(DECIMALS)
    for rank in range(1, max_k):
        margin = vote_totals[rank - 1] - vote_totals[rank]
        keep_previous = (margin > 0) | (
            (margin == 0) & (label_codes[rank - 1] < label_codes[rank])
        )
        for values in (vote_totals, label_codes, indices):
            np.copyto(values[rank], values[rank - 1], where=keep_previous)
    offsets = np.arange(len(sizes) + 1, dtype=np.int32) * max_k
    return pa.ListArray.from_arrays(offsets, labels.flatten().take(indices.T.ravel()))
