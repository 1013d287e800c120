"""Persistent storage for completed hyperparameter search trials, reusable across Spark applications."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fitloom.runtime.bounded import collect_bounded, create_local_df
from fitloom.runtime.commits import commit, commits_in

MAX_TRIALS = 1_000_000

_SCHEMA = "data string, recipe string, fold int, run int, settings string, n_rows bigint, score double"


class StoredTrial(NamedTuple):
    """One candidate's score on one fold.

    `data` is a digest of the rows and their fold assignments; `recipe` is a digest of the trial's other inputs.
    """

    data: str
    recipe: str
    fold: int
    run: int
    settings: str
    n_rows: int
    score: float | None


class TrialStore:
    """An append-only trial store. Each commit is a new Parquet directory, visible only once its marker is written.

    Commits are never modified or deleted, so any number of searches can share a store concurrently. Incomplete
    commits are never read. Trials are deduplicated on load, keeping the earliest run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = path.rstrip("/")

    def add(self, trials: Sequence[StoredTrial]) -> None:
        """Append the trials in a single atomic commit."""
        commit(create_local_df(self._spark, trials, _SCHEMA), self._folder)

    def load(self, data_digest: str) -> dict[tuple[str, int], StoredTrial]:
        """Return the trials for the given data digest, keyed by (recipe, fold)."""
        commit_paths = commits_in(self._spark, self._folder)
        if not commit_paths:
            return {}
        trials_df = (
            self._spark.read.schema(_SCHEMA)
            .parquet(*commit_paths)
            .filter(F.col("data") == data_digest)
        )
        deduplicated_df = trials_df.groupBy("recipe", "fold").agg(
            F.min(F.struct(*StoredTrial._fields)).alias("trial")
        )
        trials = [
            StoredTrial(**row)
            for row in collect_bounded(
                deduplicated_df.select("trial.*"), MAX_TRIALS, "stored trials"
            )
        ]
        return {(trial.recipe, trial.fold): trial for trial in trials}
