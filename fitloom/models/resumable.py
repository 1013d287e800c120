"""Hyperparameter searches that persist each completed trial and resume after an interruption or application failure.

Each trial is keyed by everything that determines its score: the fold, and hashes of the data and fold assignments,
the estimator and its settings, and the metric. Extending the grid reuses stored trials; changing the data reuses none.
"""

import dataclasses
from collections.abc import Callable, Mapping, Sequence
from itertools import batched, groupby
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.errors import NoRowsError
from fitloom.models.selection import MAX_FOLDS, Trial, best_trial, copy_with_settings
from fitloom.models.trial_store import StoredTrial, TrialStore
from fitloom.runtime.batches import CachedRows
from fitloom.runtime.bounded import collect_bounded, create_local_df, collect_single_row
from fitloom.runtime.commits import as_json, digest, rows_checksum
from fitloom.runtime.concurrency import run_concurrently


@dataclasses.dataclass(frozen=True)
class SearchSpace:
    """An estimator and its candidate hyperparameter settings.

    The optional `together` callback scores several candidates on all folds in shared passes.
    It must use the same metric as the search.
    """

    estimator: Estimator
    candidates: Sequence[dict]
    together: Callable[[DataFrame, list[dict]], list[Trial]] | None = None


class _Candidate(NamedTuple):
    model: str
    number: int
    settings: dict
    estimator: Estimator
    recipe: str


@dataclasses.dataclass(frozen=True)
class SearchState:
    """A snapshot of a search's candidates and stored trials."""

    folded: DataFrame
    folds: list[int]
    candidates: list[_Candidate]
    stored: dict[tuple[str, int], StoredTrial]

    @property
    def missing(self) -> list[tuple[_Candidate, int]]:
        """The candidate and fold of each pending trial."""
        return [
            (c, fold)
            for c in self.candidates
            for fold in self.folds
            if (c.recipe, fold) not in self.stored
        ]

    def table(self) -> DataFrame:
        """Return one row per stored trial, with its `settings` as JSON and the number of the `run` that stored it."""
        pairs = [
            (c, self.stored.get((c.recipe, fold)))
            for c in self.candidates
            for fold in self.folds
        ]
        rows = [
            (c.model, c.number, t.fold, as_json(c.settings), t.n_rows, t.score, t.run)
            for c, t in pairs
            if t
        ]
        schema = "model string, candidate int, fold int, settings string, n_rows bigint, score double, run int"
        return create_local_df(self.folded.sparkSession, rows, schema)

    def trials(self, model_name: str) -> list[Trial]:
        """Return one `Trial` per candidate of the named model. Raises `ValueError` if any are still pending."""
        if any(c.model == model_name for c, _ in self.missing):
            raise ValueError(f"The search of {model_name} is not finished")
        model_candidates = [c for c in self.candidates if c.model == model_name]
        return [
            Trial(
                c.settings, [self.stored[c.recipe, fold].score for fold in self.folds]
            )
            for c in model_candidates
        ]

    def refit(self, model_name: str, lowest: bool = False) -> tuple[Model, Trial]:
        """Refit the named model's best candidate on all rows and return the fitted model and its trial."""
        best = best_trial(self.trials(model_name), lowest)
        best_candidate = next(
            c
            for c in self.candidates
            if c.model == model_name and c.settings is best.settings
        )
        return best_candidate.estimator.fit(self.folded), best


def run_search(
    df: DataFrame,
    search_spaces: Mapping[str, SearchSpace],
    score: Column,
    store_path: str,
    folds: Sequence[int] | None = None,
    max_trials: int | None = None,
    batch_size: int = 20,
    parallelism: int = 8,
) -> SearchState:
    """Start or resume a search, running up to `max_trials` of the trials not yet saved under `store_path`.

    A trial trains a candidate with one `fold` held out, then evaluates that fold with the `score` aggregate.
    `folds` selects the folds to hold out (all by default); a single fold gives a holdout search. An interruption
    loses only in-flight trials. Search spaces that share passes run up to `batch_size` candidates per task.
    """
    spark = df.sparkSession
    trial_store = TrialStore(spark, store_path)
    candidates = []
    for model_name, search_space in search_spaces.items():
        for number, settings in enumerate(search_space.candidates, 1):
            estimator = copy_with_settings(search_space.estimator, settings)
            candidates.append(
                _Candidate(
                    model_name,
                    number,
                    settings,
                    estimator,
                    digest([estimator, str(score)]),
                )
            )

    with CachedRows(df) as rows:
        data_digest, fold_sizes = _fingerprint(rows.df)
        held_out_folds = [fold for fold in fold_sizes if folds is None or fold in folds]
        if not held_out_folds or len(fold_sizes) < 2:
            raise NoRowsError("There are no rows both to hold out and to learn from")
        state = SearchState(
            df, held_out_folds, candidates, trial_store.load(data_digest)
        )
        run_id = 1 + max((trial.run for trial in state.stored.values()), default=0)

        def run_task(task: list[tuple[_Candidate, int]]) -> None:
            if len(task) == 1:
                scores = [_run_single_trial(rows.df, *task[0], score)]
            else:
                batch_settings = [c.settings for c, _ in task[:: len(fold_sizes)]]
                scores = [
                    s
                    for t in search_spaces[task[0][0].model].together(
                        rows.df, batch_settings
                    )
                    for s in t.scores
                ]
            trial_store.add(
                [
                    StoredTrial(
                        data_digest,
                        c.recipe,
                        fold,
                        run_id,
                        as_json(c.settings),
                        fold_sizes[fold],
                        fold_score,
                    )
                    for (c, fold), fold_score in zip(task, scores, strict=True)
                ]
            )

        tasks = _plan_tasks(
            state.missing[:max_trials], search_spaces, len(fold_sizes), batch_size
        )
        run_concurrently(spark, run_task, tasks, parallelism)
    return dataclasses.replace(state, stored=trial_store.load(data_digest))


def _plan_tasks(
    pending: list[tuple[_Candidate, int]],
    search_spaces: Mapping[str, SearchSpace],
    n_folds: int,
    batch_size: int,
) -> list[list[tuple[_Candidate, int]]]:
    """Group pending trials into tasks.

    Shared passes score every fold, so only candidates with all folds pending are batched. Other trials run separately.
    """
    batchable_trials = {model_name: [] for model_name in search_spaces}
    single_tasks = []
    for (model_name, _), trials in groupby(pending, lambda trial: trial[0][:2]):
        trials = list(trials)
        if search_spaces[model_name].together and len(trials) == n_folds:
            batchable_trials[model_name] += trials
        else:
            single_tasks += [[trial] for trial in trials]
    return [
        list(task)
        for trials in batchable_trials.values()
        for task in batched(trials, batch_size * n_folds)
    ] + single_tasks


def _run_single_trial(
    df: DataFrame, candidate: _Candidate, fold: int, score: Column
) -> float | None:
    model = candidate.estimator.fit(df.filter(F.col("fold") != fold))
    return collect_single_row(
        model.transform(df.filter(F.col("fold") == fold)).agg(score.alias("score"))
    )["score"]


def _fingerprint(df: DataFrame) -> tuple[str, dict[int, int]]:
    """Return a digest of the data, independent of row order and partitioning, and the row count of each fold."""
    fold_stats_df = df.groupBy("fold").agg(
        F.count("*").alias("n_rows"), rows_checksum(df)
    )
    summaries = collect_bounded(fold_stats_df, MAX_FOLDS, "folds")
    if any(summary["fold"] is None for summary in summaries):
        raise ValueError("Every row needs a fold")
    summaries = sorted(list(summary.values()) for summary in summaries)
    return digest([df.dtypes, summaries]), {
        fold: n_rows for fold, n_rows, _ in summaries
    }
