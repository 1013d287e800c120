"""Storage for intermediate tables in the shared checkpoint directory, where they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetWriter
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.functions.columns import columns
from fitloom.runtime.sessions import with_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_CODEC_CONF_KEY = "spark.sql.parquet.compression.codec"
# Dictionary encoding costs more than it saves when most values are distinct.
_ZSTD_NO_DICTIONARY_CONF = {
    _CODEC_CONF_KEY: "zstd",
    "parquet.enable.dictionary": "false",
}
_ROW_GROUP_BYTES = 32 << 20
_MAX_OPEN_FILES = 12
_LOCAL_DIR_LOCK = threading.Lock()
_SCRATCH_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCRATCH_SCOPE: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    with _LOCAL_DIR_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="fitloom-"))
            checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def unique_name(prefix: str) -> str:
    """Return a directory name that is unique across previous and concurrent runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{unique_name(prefix)}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    free_shuffles: bool = False,
) -> DataFrame:
    """Write Parquet to a new path and read it back, so that downstream steps do not recompute it.

    With `free_shuffles`, Spark deletes the write's shuffle files immediately instead of at a later garbage collection.
    """
    output_df = with_settings(df, _SHUFFLE_CLEANUP_CONF) if free_shuffles else df
    output_df.write.partitionBy(*partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(columns(df.columns)) if partition_by else stored_df


def write_unsorted(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    """Like `write_table`, but use concurrent file writers to avoid sorting. Suits wide rows in few output partitions.

    If a task writes to more than `_MAX_OPEN_FILES` partitions, Spark falls back to sorting the remaining rows.
    """
    settings = {
        "spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_FILES,
        "parquet.block.size": _ROW_GROUP_BYTES,
    }
    output_df = with_settings(df, {key: str(value) for key, value in settings.items()})
    output_df.write.partitionBy(*partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema).parquet(path).select(columns(df.columns))
    )


def prefer_zstd(df: DataFrame) -> DataFrame:
    """Configure `df` to write with Zstandard and no dictionary encoding, unless its session sets a Parquet codec.

    The result is bound to an isolated session so that other DataFrames keep their codec. Temp views created from it
    are visible to the original session only if they are global.
    """
    return (
        df
        if df.sparkSession.conf.get(_CODEC_CONF_KEY, None)
        else with_settings(df, _ZSTD_NO_DICTIONARY_CONF)
    )


def write_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType,
    path: str,
) -> DataFrame:
    """Like `write_table` on `df.mapInArrow(transform, schema)`, but each task writes its Arrow batches directly.

    Spark's writer processes arrays one element at a time, which dominates the cost for large arrays. It remains
    the fallback for file systems that PyArrow cannot open. Each file is renamed to its final per-partition name only
    once it is complete, so task retries do not create duplicates.
    """
    spark = df.sparkSession
    arrow_schema = to_arrow_schema(schema)
    uri = arrow_uri(spark, path)
    try:
        FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError):
        return write_table(df.mapInArrow(transform, schema), path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, output_dir = FileSystem.from_uri(uri)
        temp_path = f"{output_dir}/_unfinished-{uuid.uuid4().hex}"
        with ParquetWriter(
            temp_path, arrow_schema, fs, use_dictionary=False, compression="zstd"
        ) as writer:
            for row_group in _iter_row_groups(transform(batches)):
                writer.write_table(row_group)
        fs.move(
            temp_path, f"{output_dir}/part-{TaskContext.get().partitionId():06}.parquet"
        )
        yield from ()

    # Spark writes no rows here. It creates the directory, fails if it exists, and adds the success marker at the end.
    return write_table(df.mapInArrow(write_partition, schema), path)


def _iter_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), free_shuffles: bool = False
) -> DataFrame:
    """Compute `df` once and truncate its lineage. The scratch table is deleted on `release` or application exit."""
    path = new_scratch_path(df.sparkSession, "scratch")
    stored_df = write_table(df, path, partition_by, free_shuffles)
    fs, jvm_path = hadoop_path(df.sparkSession, path)
    fs.deleteOnExit(jvm_path)
    _SCRATCH_PATHS[stored_df] = path
    _SCRATCH_SCOPE.get([]).append(stored_df)
    return stored_df


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """Track the scratch tables this thread creates in the block, including inside operators, for later `release`."""
    tables = []
    token = _SCRATCH_SCOPE.set(tables)
    try:
        yield tables
    finally:
        _SCRATCH_SCOPE.reset(token)


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by `materialize`. Other tables are ignored."""
    for table in tables:
        if path := _SCRATCH_PATHS.pop(table, None):
            fs, jvm_path = hadoop_path(table.sparkSession, path)
            fs.delete(jvm_path, True)
            fs.cancelDeleteOnExit(jvm_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists. Supports any file system that Spark can read."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from `DataFrame.inputFiles`."""
    fs, jvm_path = hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(jvm_path).getLen()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Resolve `path` as Spark does and return a URI that tasks can open with PyArrow."""
    fs, jvm_path = hadoop_path(spark, path)
    scheme, rest = fs.makeQualified(jvm_path).toUri().toASCIIString().split(":", 1)
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path
