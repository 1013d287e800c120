"""Writers for a job's output tables, reports and models."""

import logging
from collections.abc import Sequence

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from fitloom.runtime.concurrency import run_concurrently
from fitloom.runtime.storage import exists, new_scratch_path, unique_name, write_table

_LOG = logging.getLogger(__name__)


class JobOutput:
    """A job's output folder: the one given, or a new one under `spark.checkpoint.dir`.

    Nothing is ever overwritten. Writing a name that already exists is an error.
    """

    def __init__(self, spark: SparkSession, folder: str | None):
        self._spark = spark
        self.folder = (
            folder.rstrip("/") if folder else new_scratch_path(spark, "output")
        )
        _LOG.info("Writing outputs to %s", self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back so that downstream steps do not recompute it."""
        return write_table(df, self.path(name), partition_by)

    def report(self, **summaries: DataFrame) -> None:
        """Write each small, named summary as a single JSON Lines file."""

        def write_summary(name: str) -> None:
            summaries[name].coalesce(1).write.json(
                self.path(name), ignoreNullFields=False
            )

        run_concurrently(self._spark, write_summary, summaries)

    def save(self, **models: MLWritable) -> None:
        """Save each named model or pipeline so it can be restored with its class's `load` method."""
        run_concurrently(
            self._spark, lambda name: models[name].save(self.path(name)), models
        )

    def section(self, name: str) -> "JobOutput":
        """Return an output subdirectory for one part of a larger job."""
        return JobOutput(self._spark, self.path(name))

    def attempt(self, *output_names: str) -> "JobOutput":
        """Return this directory, or a new subdirectory if a previous attempt wrote any of the named outputs."""
        has_existing_output = any(
            exists(self._spark, self.path(name)) for name in output_names
        )
        return self.section(unique_name("attempt")) if has_existing_output else self
