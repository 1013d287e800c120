"""Exactly-once streaming sinks backed by plain Parquet.

Each sink processes all available input and returns the resulting table. Calling it again
with the same directory resumes from the checkpointed offsets and state.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from fitloom.functions.columns import columns
from fitloom.operators.ranking import top_per_group
from fitloom.runtime.bounded import create_local_df
from fitloom.runtime.sessions import with_settings
from fitloom.runtime.storage import exists, hadoop_path, unique_name
from fitloom.sources.outputs import JobOutput

# Minimum and maximum delta counts for compaction. In between, compact once the deltas total half the snapshot size.
FEWEST_CHANGES = 4
MAX_DELTAS = 64

# The streams accept arbitrarily late data, so their state must be able to grow beyond the JVM heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def append_stream(rows: DataFrame, output: JobOutput, name: str) -> DataFrame:
    """Append the stream's rows to a table. Spark's file sink hides files from uncommitted batches."""
    _run_to_completion(
        rows.writeStream.format("parquet").option("path", output.path(name)),
        output,
        name,
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(output.path(name))


def upsert_stream(
    aggregate: DataFrame, key: Sequence[str], output: JobOutput, name: str
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregate by key, using the RocksDB state store."""
    table = UpsertedTable(
        aggregate.sparkSession, output.path(name), aggregate.schema, key
    )
    writer = with_settings(aggregate, _ROCKSDB_STATE_CONF).writeStream.outputMode(
        "update"
    )
    _run_to_completion(writer.foreachBatch(table.upsert), output, name)
    return table.read()


class _Part(NamedTuple):
    version: int
    path: str
    size: int


class UpsertedTable:
    """A merge-on-read table stored as a full snapshot sorted by key, plus a delta for each later batch.

    Batches write only changed rows, and reads rank only the deltas. A part is visible once Spark writes its `_SUCCESS`
    marker, so the table stays consistent after an interruption, and replaying a batch is idempotent.
    Compaction deletes superseded parts written by this instance; those from earlier runs remain but are ignored.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, key: Sequence[str]
    ):
        self._spark = spark
        self._folder = folder
        self._key = key
        self._schema = StructType([*schema, StructField("version", LongType())])
        self._written: list[str] = []

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(*self._parts()).drop("version")

    def upsert(self, updates: DataFrame, version: int) -> None:
        """Write rows that supersede earlier versions of the same keys, compacting the table if needed."""
        self._write(
            "changes",
            version,
            updates.withColumn("version", F.lit(version).cast("bigint")),
        )
        snapshot, deltas = self._parts()
        size_threshold_reached = 2 * sum(part.size for part in deltas) >= sum(
            part.size for part in snapshot
        )
        if len(deltas) >= (FEWEST_CHANGES if size_threshold_reached else MAX_DELTAS):
            obsolete_paths, self._written = self._written, []
            compacted = self._newest(snapshot, deltas).repartitionByRange(
                *columns(self._key)
            )
            self._write(
                "snapshot", version, compacted.sortWithinPartitions(columns(self._key))
            )
            for fs, path in (
                hadoop_path(self._spark, part_path) for part_path in obsolete_paths
            ):
                fs.delete(path, True)

    def _write(self, kind: str, version: int, rows: DataFrame) -> None:
        path = f"{self._folder}/{unique_name(f'{kind}-{version}')}"
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(path)
        self._written.append(path)

    def _parts(self) -> tuple[list[_Part], list[_Part]]:
        """Return the latest committed snapshot, if any, and the deltas committed after it."""
        fs, folder = hadoop_path(self._spark, self._folder)
        paths = (
            [status.getPath() for status in fs.listStatus(folder)]
            if fs.exists(folder)
            else []
        )
        entries = [
            (*path.getName().split("-")[:2], path)
            for path in paths
            if "-" in path.getName()
        ]
        deltas = []
        for kind, version, path in sorted(
            entries, key=lambda entry: (int(entry[1]), entry[0]), reverse=True
        ):
            if exists(self._spark, f"{path}/_SUCCESS"):
                part = _Part(
                    int(version), str(path), fs.getContentSummary(path).getLength()
                )
                if kind == "snapshot":
                    return [part], deltas
                deltas.append(part)
        return [], deltas

    def _newest(self, snapshot: list[_Part], deltas: list[_Part]) -> DataFrame:
        snapshot_rows, delta_rows = (
            self._rows(parts).withColumn("_key", F.struct(*self._key))
            for parts in (snapshot, deltas)
        )
        latest_rows = top_per_group(
            delta_rows, [F.desc("version")], ["_key"], 1, "_newest"
        ).drop("_newest")
        return (
            snapshot_rows.join(delta_rows, "_key", "left_anti")
            .unionByName(latest_rows)
            .select(columns(self._schema.names))
        )

    def _rows(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *[part.path for part in parts]
        )


def _run_to_completion(writer: DataStreamWriter, output: JobOutput, name: str) -> None:
    query = (
        writer.option("checkpointLocation", output.path(f"{name}_progress"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
