"""Aggregations whose partial results are NumPy arrays: Gram matrices, gradients, histograms, weights.

Each task reduces its Arrow batches to one array per key. These partials are merged by tree aggregation,
so the driver receives at most `FAN_IN` arrays per key regardless of cluster size.
For large sums, such as a network's weights, the driver receives only the total.
"""

import math
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.columns import column
from fitloom.runtime.storage import file_size

FAN_IN = 16

# At or above this size, computing the final sum on the executors is worth an extra shuffle.
LARGE_SUM_BYTES = 128 << 10

Partials = Iterable[tuple[int, np.ndarray]]
Summarizer = Callable[[Iterator[pa.RecordBatch]], Partials]
Merger = Callable[[np.ndarray, np.ndarray], np.ndarray]

_LIGHT_TASK_ROWS = 8192
_SPLIT_BYTES = 64 << 20
_HEAVY_TASK_BYTES = 4 << 20
_HEAVY_TASKS_PER_CORE = 16
_CHUNK_BYTES = 256 << 10
_CHUNK_INDEX_BITS = 20
_SUMMING_TASK_BYTES = 32 << 20
_PARTIAL_SCHEMA = "key long, origin long, partial binary"


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix, one row per list. `dtype=None` preserves the type."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten()
    lengths = np.diff(vectors.offsets.to_numpy())
    if vectors.null_count or values.null_count or (lengths != lengths[:1]).any():
        raise ValueError("Feature vectors must be equally long and hold no nulls")
    return np.asarray(values.to_numpy(), dtype).reshape(
        len(vectors), lengths[0] if len(lengths) else 0
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy array to an Arrow column with one flattened list per entry along the first axis."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * math.prod(matrix.shape[1:])
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def map_vectors(vectors: Column, func: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply a row-wise matrix function to an array column, batching arrays by length. Nulls are preserved.

    For hundreds of operations per row this is many times faster than Spark's array functions, which
    are interpreted one value at a time.
    """

    @F.arrow_udf("array<double>")
    def mapped(batch: pa.Array) -> pa.Array:
        lengths = batch.value_lengths().fill_null(-1).to_numpy()
        parts = []
        for length, indices in group_indices_by_value(lengths):
            if length < 0:
                parts.append(pa.nulls(len(indices), pa.list_(pa.float64())))
            else:
                parts.append(
                    to_lists(
                        np.asarray(func(to_matrix(batch.take(indices))), np.float64)
                    )
                )
        return (
            parts[0]
            if len(parts) == 1
            else pa.concat_arrays(parts).take(lengths.argsort(kind="stable").argsort())
        )

    return mapped(vectors)


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a `(value, indices)` pair for each distinct integer in `values`."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def reduce_partitions(
    df: DataFrame,
    summarize: Summarizer,
    merge: Merger = np.add,
    partitions: int = FAN_IN**2,
) -> dict[int, np.ndarray]:
    """Run `summarize` on each partition's batches and merge the resulting arrays by key.

    Key cardinality must be bounded by the model size, not the data size. Passing the actual number of `partitions`
    sizes the merge tree and avoids a shuffle for small tables. Merge order depends only on
    partition IDs, so a retry or a different cluster cannot change the floating-point result.
    """
    partials = _compute_partials(
        df, lambda batches: fold(summarize(batches), merge).items()
    )
    merged = _tree_merge_partials(partials, partitions, merge)
    collected = sorted(
        _deserialize_partials(merged.toArrow().to_batches()), key=attrgetter("origin")
    )
    return fold(((partial.key, partial.values) for partial in collected), merge)


def sum_partitions(
    df: DataFrame, summarize: Summarizer, partitions: int, nbytes: int
) -> dict[int, np.ndarray]:
    """Compute exactly the same sums as `reduce_partitions`, for arrays totalling about `nbytes`.

    Large arrays are split into chunks, which executors sum in merge tree order. The driver then receives each
    value once instead of once per branch.
    """
    if nbytes < LARGE_SUM_BYTES or partitions == 1:
        return reduce_partitions(df, summarize, partitions=partitions)

    def chunk_partials(batches: Iterator[pa.RecordBatch]) -> Partials:
        for key, values in fold(summarize(batches), np.add).items():
            yield from enumerate(
                np.array_split(values, 1 + values.nbytes // _CHUNK_BYTES, axis=-1),
                key << _CHUNK_INDEX_BITS,
            )

    partials = _compute_partials(df, chunk_partials)
    while (n_buckets := math.ceil(partitions / FAN_IN)) > FAN_IN:
        partials = _merge_by_bucket(partials, n_buckets, np.add)
        partitions = n_buckets

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordered = sorted(
            _deserialize_partials(batches),
            key=lambda partial: (partial.origin % n_buckets, partial.origin),
        )
        bucket_sums = fold(
            (
                ((partial.key, partial.origin % n_buckets), partial.values)
                for partial in ordered
            ),
            np.add,
        )
        for key, values in fold(
            ((key, values) for (key, _), values in bucket_sums.items()), np.add
        ).items():
            yield _serialize_partial(key, 0, values)

    n_tasks = math.ceil(nbytes * partitions / _SUMMING_TASK_BYTES)
    totals = partials.repartition(n_tasks, "key").mapInArrow(
        sum_chunks, _PARTIAL_SCHEMA
    )
    chunks = sorted(
        _deserialize_partials(totals.toArrow().to_batches()), key=attrgetter("key")
    )
    return {
        key: np.concatenate([chunk.values for chunk in group], axis=-1)
        for key, group in groupby(chunks, lambda chunk: chunk.key >> _CHUNK_INDEX_BITS)
    }


def core_count(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition to use every core if the input is too small for one split per core. Larger inputs are unchanged."""
    spark = df.sparkSession
    files = df.inputFiles()
    cores = core_count(spark)
    if (
        len(files) >= cores
        or sum(file_size(spark, path) for path in files) >= cores * _SPLIT_BYTES
    ):
        return df
    return df.repartition(cores)


def repartition_for_heavy_compute(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique `key` to balance rows that are expensive to process for their size, such as images.

    A filter can leave all remaining rows in a few files, however many the table has. The shuffle is therefore
    skipped only when the input has enough splits to even out the skew.
    """
    spark = df.sparkSession
    cores = core_count(spark)
    bytes_per_core = sum(file_size(spark, path) for path in df.inputFiles()) / cores
    if bytes_per_core >= _HEAVY_TASKS_PER_CORE * _SPLIT_BYTES:
        return df
    return df.repartition(
        cores * min(_HEAVY_TASKS_PER_CORE, 1 + int(bytes_per_core / _HEAVY_TASK_BYTES)),
        column(key),
    )


class CachedRows:
    """Context manager that caches a DataFrame across the passes of one fit. Lost blocks are recomputed from lineage.

    Set `light` when the per-row work is cheap, so that a small table is coalesced into fewer partitions.
    """

    def __init__(self, df: DataFrame, light: bool = False):
        self.df, self._light = df, light

    def __enter__(self) -> "CachedRows":
        # A unique tag prevents concurrent fits with identical plans from sharing, then unpersisting, one cache entry.
        self._tagged = self.df.withColumn("_fit", F.lit(uuid.uuid4().hex)).persist()
        self.count = self._tagged.count()
        self.df = self._tagged.drop("_fit")
        self.partitions = self.df.rdd.getNumPartitions()
        if self._light and self.count < self.partitions * _LIGHT_TASK_ROWS:
            self.partitions = min(self.partitions, 2 + self.count // _LIGHT_TASK_ROWS)
            self.df = self.df.coalesce(self.partitions)
        return self

    def __exit__(self, *error) -> None:
        self._tagged.unpersist()

    def reduce(self, summarize: Summarizer, nbytes: int = 0) -> dict[int, np.ndarray]:
        """Sum arrays by key in one pass over all rows. If they can be large, pass their total size as `nbytes`."""
        return sum_partitions(self.df, summarize, self.partitions, nbytes)

    def conclude[R](
        self,
        summarize: Summarizer,
        merge: Merger,
        finalize: Callable[[int, np.ndarray], R],
    ) -> dict[int, R]:
        """Merge large arrays by key in one pass, `finalize` them on executors, and collect only the small results."""

        def merge_and_finalize(
            key: int, partials: Iterator[np.ndarray]
        ) -> pa.RecordBatch:
            return _serialize_partial(key, 0, finalize(key, reduce(merge, partials)))

        results = self.regroup(
            summarize, merge_and_finalize, _PARTIAL_SCHEMA, merge
        ).toArrow()
        return {
            result.key: result.values
            for result in _deserialize_partials(results.to_batches())
        }

    def regroup(
        self,
        summarize: Summarizer,
        finalize: Callable[
            [int, Iterator[np.ndarray]], pa.RecordBatch | Iterator[pa.RecordBatch]
        ],
        schema: str,
        merge: Merger | None = None,
        n_tasks: int | None = None,
    ) -> DataFrame:
        """Group arrays too numerous to collect by key in one pass, and convert each group to rows with `finalize`.

        If `merge` is given, the arrays are tree-merged first, so `finalize` gets input from at most `FAN_IN` tasks
        per key. Keys are distributed across `n_tasks` partitions, which defaults to the input partition count.
        """

        def finalize_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for key, partials in groupby(
                _deserialize_partials(batches), attrgetter("key")
            ):
                rows = finalize(key, (partial.values for partial in partials))
                yield from [rows] if isinstance(rows, pa.RecordBatch) else rows

        partials = _compute_partials(self.df, summarize)
        if merge:
            partials = _tree_merge_partials(partials, self.partitions, merge)
        by_key = partials.repartitionById(
            n_tasks or self.partitions, F.col("key").cast("int")
        )
        return by_key.sortWithinPartitions("key", "origin").mapInArrow(
            finalize_groups, schema
        )


@contextmanager
def shared(spark: SparkSession, model_state: object) -> Iterator[Broadcast]:
    """Broadcast model state for one pass and destroy the broadcast on exit."""
    broadcast = spark.sparkContext.broadcast(_PickledWithCode(model_state))
    try:
        yield broadcast
    finally:
        broadcast.destroy()


class _PickledWithCode:
    """Wrapper that unpickles to its value. Uses cloudpickle, as tasks do, to ship this library's class definitions."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


class _Partial(NamedTuple):
    key: int
    origin: int
    values: np.ndarray


def _compute_partials(df: DataFrame, summarize: Summarizer) -> DataFrame:
    def emit_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, values in summarize(batches):
            yield _serialize_partial(key, TaskContext.get().partitionId(), values)

    return df.mapInArrow(emit_partials, _PARTIAL_SCHEMA)


def _tree_merge_partials(
    partials: DataFrame, partitions: int, merge: Merger
) -> DataFrame:
    while partitions > FAN_IN:
        partitions = math.ceil(partitions / FAN_IN)
        partials = _merge_by_bucket(partials, partitions, merge)
    return partials


def _merge_by_bucket(partials: DataFrame, n_buckets: int, merge: Merger) -> DataFrame:
    def merge_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (key, bucket), group in groupby(
            _deserialize_partials(batches),
            lambda partial: (partial.key, partial.origin % n_buckets),
        ):
            yield _serialize_partial(
                key, bucket, reduce(merge, (partial.values for partial in group))
            )

    keys = [F.col("key"), F.col("origin") % n_buckets]
    return (
        partials.repartition(*keys)
        .sortWithinPartitions(*keys, "origin")
        .mapInArrow(merge_groups, _PARTIAL_SCHEMA)
    )


def fold(partials: Partials, merge: Merger) -> dict[int, np.ndarray]:
    """Merge the arrays for each key in input order."""
    totals = {}
    for key, values in partials:
        totals[key] = merge(totals[key], values) if key in totals else values
    return totals


def _serialize_partial(key: int, origin: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": [int(key)],
            "origin": [origin],
            "partial": [pickle.dumps(values, protocol=5)],
        }
    )


def _deserialize_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[_Partial]:
    for batch in batches:
        for key, origin, partial in zip(
            batch["key"].to_pylist(), batch["origin"].to_pylist(), batch["partial"]
        ):
            yield _Partial(key, origin, pickle.loads(partial.as_buffer()))
