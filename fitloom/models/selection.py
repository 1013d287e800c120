"""Cross-validation and hyperparameter search.

These functions support any estimator by fitting it once per fold and candidate. Model families that can
score a whole grid in shared passes implement that in their own modules and return the same `Trial` type.
"""

import dataclasses
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import product
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.columns import columns
from fitloom.runtime.batches import (
    CachedRows,
    Partials,
    group_indices_by_value,
    reduce_partitions,
    to_matrix,
)
from fitloom.runtime.bounded import collect_distinct_values, collect_single_row
from fitloom.runtime.concurrency import run_concurrently

MAX_FOLDS = 1000


@dataclasses.dataclass(frozen=True)
class Trial:
    """A candidate's settings and score on each non-empty fold. `figures` holds extra metrics averaged over folds."""

    settings: dict
    scores: list[float]
    figures: dict[str, float] = dataclasses.field(default_factory=dict)

    @property
    def mean(self) -> float:
        """The unweighted mean of the fold scores."""
        return fmean(self.scores)

    @property
    def deviation(self) -> float:
        """The population standard deviation of the fold scores."""
        return float(np.std(self.scores))


def grid(**choices: Sequence) -> list[dict]:
    """Return the Cartesian product of the hyperparameter choices, with the last one varying fastest."""
    return [dict(zip(choices, values)) for values in product(*choices.values())]


def best_trial(trials: Sequence[Trial], lowest: bool = False) -> Trial:
    """Return the trial with the highest mean score, or the lowest if `lowest` is set.

    Means are rounded to ignore floating-point error, and ties go to the first trial.
    """
    if lowest:
        return min(trials, key=lambda trial: float(f"{trial.mean:.12g}"))
    return max(trials, key=lambda trial: round(trial.mean, 9))


def copy_with_settings(estimator: Estimator, settings: Mapping) -> Estimator:
    """Return a copy of a fitloom or MLlib estimator with the given settings overridden.

    Pipeline stage settings are named `<stage index>.<setting>`, such as `0.keep`.
    """
    if isinstance(estimator, Pipeline):
        stages = list(estimator.getStages())
        for name, value in settings.items():
            stage_index, setting = name.split(".", 1)
            stages[int(stage_index)] = copy_with_settings(
                stages[int(stage_index)], {setting: value}
            )
        return Pipeline(stages=stages)
    if dataclasses.is_dataclass(estimator):
        return dataclasses.replace(estimator, **settings)
    return estimator.copy(
        {estimator.getParam(name): value for name, value in settings.items()}
    )


def cross_validate(
    estimator: Estimator,
    df: DataFrame,
    score: Column,
    candidates: Sequence[dict] = ({},),
    parallelism: int = 8,
    **extra_metrics: Column,
) -> list[Trial]:
    """Score each candidate on each `fold` after training on the remaining folds.

    `score` and `extra_metrics` are aggregate expressions over the predictions.
    """
    with CachedRows(df) as rows:
        folds = collect_distinct_values(rows.df, "fold", MAX_FOLDS)
        splits = [
            (
                rows.df.filter(F.col("fold") != fold),
                rows.df.filter(F.col("fold") == fold),
            )
            for fold in folds
        ]
        return _run_trials(
            estimator, splits, score, candidates, parallelism, **extra_metrics
        )


def validation_curve(
    estimator: Estimator,
    train_df: DataFrame,
    validation_df: DataFrame,
    score: Column,
    candidates: Sequence[dict],
    parallelism: int = 8,
) -> list[Trial]:
    """Score each candidate on a single validation set."""
    with CachedRows(train_df) as rows:
        return _run_trials(
            estimator, [(rows.df, validation_df)], score, candidates, parallelism
        )


def grid_search(
    estimator: Estimator,
    df: DataFrame,
    score: Column,
    candidates: Sequence[dict],
    lowest: bool = False,
    **extra_metrics: Column,
) -> tuple[Model, list[Trial]]:
    """Cross-validate all candidates of an estimator or a whole pipeline, and refit the best on all rows."""
    trials = cross_validate(estimator, df, score, candidates, **extra_metrics)
    return (
        copy_with_settings(estimator, best_trial(trials, lowest).settings).fit(df),
        trials,
    )


def cross_validate_accuracy(
    df: DataFrame,
    features: str,
    label: str,
    candidates: Sequence[dict],
    predict: Callable[[int, np.ndarray], np.ndarray],
) -> list[Trial]:
    """Compute the accuracy of all candidates on all folds in one pass.

    `predict(fold, vectors)` must return one column of predictions per candidate.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Partials:
        for batch in batches:
            vectors = to_matrix(batch[features])
            labels = batch[label].to_numpy(zero_copy_only=False)
            for fold, indices in group_indices_by_value(batch["fold"].to_numpy()):
                yield fold, np.r_[
                    len(indices),
                    (predict(fold, vectors[indices]) == labels[indices, None]).sum(
                        axis=0
                    ),
                ]

    counts = reduce_partitions(df.select(columns([features, label, "fold"])), summarize)
    scores = np.array([counts[fold][1:] / counts[fold][0] for fold in sorted(counts)])
    return [
        Trial(settings, fold_scores.tolist())
        for settings, fold_scores in zip(candidates, scores.T)
    ]


def _run_trials(
    estimator: Estimator,
    splits: Sequence[tuple[DataFrame, DataFrame]],
    score: Column,
    candidates: Sequence[dict],
    parallelism: int,
    **extra_metrics: Column,
) -> list[Trial]:
    groups = defaultdict(list)
    for index, settings in enumerate(candidates):
        groups[
            (
                repr(_split_pipeline_settings(estimator, settings)[0])
                if isinstance(estimator, Pipeline)
                else index
            )
        ].append(index)

    def evaluate(
        task: tuple[list[int], tuple[DataFrame, DataFrame]],
    ) -> list[tuple[int, list[float]]]:
        indices, (train_df, validation_df) = task
        metrics_col = F.array(score, *extra_metrics.values()).alias("measures")
        models = _fit_candidate_group(
            estimator, train_df, [candidates[index] for index in indices]
        )
        return list(
            zip(
                indices,
                [
                    collect_single_row(model.transform(validation_df).agg(metrics_col))[
                        "measures"
                    ]
                    for model in models
                ],
            )
        )

    metrics_by_candidate = defaultdict(list)
    for results in run_concurrently(
        splits[0][0].sparkSession,
        evaluate,
        product(groups.values(), splits),
        parallelism,
    ):
        for index, metric_values in results:
            metrics_by_candidate[index].append(metric_values)
    trials = []
    for index, settings in enumerate(candidates):
        scores, *extra_values = zip(*metrics_by_candidate[index])
        trials.append(
            Trial(
                dict(settings),
                list(scores),
                dict(zip(extra_metrics, map(fmean, extra_values))),
            )
        )
    return trials


def _split_pipeline_settings(
    pipeline: Pipeline, settings: Mapping
) -> tuple[dict, dict]:
    """Split settings into upstream and final-stage settings, removing the stage prefix from the latter."""
    prefix = f"{len(pipeline.getStages()) - 1}."
    final_settings = {
        name.removeprefix(prefix): value
        for name, value in settings.items()
        if name.startswith(prefix)
    }
    return {
        name: value for name, value in settings.items() if not name.startswith(prefix)
    }, final_settings


def _fit_candidate_group(
    estimator: Estimator, train_df: DataFrame, candidates: Sequence[dict]
) -> list[Model]:
    """Fit one model per candidate.

    Pipeline candidates must differ only in the final stage, as the upstream stages are fitted once and reused.
    The final stage can also share passes if it implements `fit_variants`.
    """
    if not isinstance(estimator, Pipeline):
        return [
            copy_with_settings(estimator, settings).fit(train_df)
            for settings in candidates
        ]
    *upstream_stages, final_stage = copy_with_settings(
        estimator, _split_pipeline_settings(estimator, candidates[0])[0]
    ).getStages()
    upstream_model = Pipeline(stages=upstream_stages).fit(train_df)
    variants = [
        copy_with_settings(
            final_stage, _split_pipeline_settings(estimator, settings)[1]
        )
        for settings in candidates
    ]
    transformed_df = upstream_model.transform(train_df)
    if hasattr(final_stage, "fit_variants"):
        models = final_stage.fit_variants(transformed_df, variants)
    else:
        models = [variant.fit(transformed_df) for variant in variants]
    return [PipelineModel([*upstream_model.stages, model]) for model in models]
