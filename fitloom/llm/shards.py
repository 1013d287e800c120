"""Count billions of 64-bit keys across a corpus and give each shard the global counts of its own keys.

A corpus has too many shingles or anchors to shuffle as individual rows. Each shard therefore pre-aggregates its keys
and emits one packed row (a report) per bucket of the key space. When there are too many shards for a single level,
tree aggregation is used: each group of senders (a region) sums a few coarse buckets and repacks them into finer ones.
This limits each task to `FAN_IN` output rows and `FAN_IN` senders, regardless of corpus size or key skew. Only counts
greater than one are sent back (the replies).
"""

import itertools
import math
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.ragged import (
    binary_column,
    sizes_to_bounds,
    list_column,
    concat_ranges,
    run_start_mask,
)
from fitloom.llm.texts import Texts

SHARD_BYTES = 4 << 20
MIN_SHARDS = 8

# Maximum number of senders a task reads from, and of buckets it writes to.
FAN_IN = 1 << 13

# Per-row overhead added to the text size, so that empty texts also count towards the shard size.
ROW_BYTES = 64

# Low-order bytes shuffled per key in single-level aggregation. The high bits that select the bucket are omitted.
TAIL_BYTES = 5

_MOST_PER_TASK = 256

# A sender's keys are sorted, and `first` is the index of a bucket's first key. Counts are stored sparsely: `places`
# and `totals` hold the indices and values of the counts greater than one.
_REPLIES_SCHEMA = "bucket int, shard int, places array<int>, totals array<long>"
_REPORTS_SCHEMA = f"{_REPLIES_SCHEMA}, first long, tails binary"


class HasKeys(Protocol):
    """Data derived from a shard, with one uniformly hashed key for each item to count."""

    keys: np.ndarray


def shard_count(total_bytes: int | None, shard_bytes: int, min_shards: int = 1) -> int:
    """Return the number of shards of about `shard_bytes` needed for `total_bytes`, which is None for empty input."""
    return max(min_shards, math.ceil((total_bytes or 0) / shard_bytes))


def shard_for_key(count: int, *key: Column | str) -> Column:
    """Hash the key columns to a shard id in `[0, count)`."""
    return F.pmod(F.xxhash64(*key), count).cast("int")


def partition_round_robin(rows: DataFrame, number: str, count: int) -> DataFrame:
    """Assign groups to partitions round-robin by the id column `number`, whose values are below `count`.

    Hash partitioning would give some tasks twice as many groups.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionById(
        max(min(count, shuffle_partitions), count // _MOST_PER_TASK), number
    )


def with_corpus_counts[K: HasKeys](
    shards: DataFrame,
    count: int,
    extract_keys: Callable[[pa.Table], K],
    build_output: Callable[[K, np.ndarray], pa.Table],
    schema: str,
    shards_per_bucket: int = 1,
    fan_in: int = FAN_IN,
    tail_bytes: int = TAIL_BYTES,
) -> DataFrame:
    """Apply `build_output` to each shard's `extract_keys` result and the corpus-wide counts of those keys.

    `shards` must hold `count` shards, partitioned on the `shard` column with `partition_round_robin`. `extract_keys`
    runs twice per shard and must return the same keys regardless of row order.

    With up to `fan_in` shards, a key is identified by its bucket and its lowest `tail_bytes` bytes. With five bytes,
    about one key in a million collides with another, and both are overcounted. With eight, counts are exact at any
    scale. Multi-level aggregation always uses the full key.
    """
    if not 1 <= tail_bytes <= 8:
        raise ValueError("Between 1 and 8 bytes of a key can be sent")
    levels = next(level for level in itertools.count(1) if fan_in**level >= count)
    region_size = next(size for size in range(1, fan_in + 1) if size**levels >= count)
    buckets = math.ceil(region_size / shards_per_bucket)
    key_bytes = tail_bytes if levels == 1 else 8

    def count_shard_keys(shard: pa.Table) -> pa.Table:
        distinct_keys, counts = np.unique(extract_keys(shard).keys, return_counts=True)
        return _report(
            shard["shard"][0].as_py(), distinct_keys, counts, buckets, key_bytes
        )

    def finalize_shard(shard: pa.Table, replies: pa.Table) -> pa.Table:
        extracted = extract_keys(shard)
        return build_output(extracted, _lookup_counts(extracted.keys, replies))

    reports = shards.groupBy("shard").applyInArrow(count_shard_keys, _REPORTS_SCHEMA)
    replies = partition_round_robin(
        _aggregate_reports(reports, buckets, count, region_size, key_bytes).drop(
            "bucket"
        ),
        "shard",
        count,
    )
    return (
        shards.groupBy("shard")
        .cogroup(replies.groupBy("shard"))
        .applyInArrow(finalize_shard, schema)
    )


def _aggregate_reports(
    reports: DataFrame, buckets: int, num_senders: int, region_size: int, key_bytes: int
) -> DataFrame:
    """Sum the partial counts and return the global totals for each sender.

    If there are too many senders for one task, aggregate by region and recurse with the regions as senders.
    """
    num_regions = math.ceil(num_senders / region_size)
    split_factor = min(region_size, num_regions)

    def aggregate_bucket(reports: pa.Table) -> pa.Table:
        codes, _, totals = _sum_by_key(reports, key_bytes, in_order=False)
        return _build_replies(reports, totals[codes], key_bytes)

    def aggregate_region(reports: pa.Table) -> pa.Table:
        return _report(
            reports["region"][0].as_py(),
            *_sum_by_key(reports, key_bytes)[1:],
            buckets * split_factor,
            key_bytes,
        )

    def propagate_totals(reports: pa.Table, parent_replies: pa.Table) -> pa.Table:
        codes, _, totals = _sum_by_key(reports, key_bytes)
        indices, global_totals = _unpack_repeated_counts(parent_replies)
        totals[indices] = global_totals
        return _build_replies(reports, totals[codes], key_bytes)

    if num_regions == 1:
        return (
            partition_round_robin(reports, "bucket", buckets)
            .groupBy("bucket")
            .applyInArrow(aggregate_bucket, _REPLIES_SCHEMA)
        )
    by_region = reports.withColumn(
        "region", F.expr(f"int(shard div {region_size})")
    ).groupBy("bucket", "region")
    parent_replies = _aggregate_reports(
        by_region.applyInArrow(aggregate_region, _REPORTS_SCHEMA),
        buckets * split_factor,
        num_regions,
        region_size,
        key_bytes,
    )
    rebucketed = parent_replies.withColumn(
        "bucket", F.expr(f"int(bucket div {split_factor})")
    )
    return by_region.cogroup(rebucketed.groupBy("bucket", "shard")).applyInArrow(
        propagate_totals, _REPLIES_SCHEMA
    )


def _report(
    sender: int, keys: np.ndarray, counts: np.ndarray, buckets: int, key_bytes: int
) -> pa.Table:
    """Pack sorted, distinct keys and their counts into one row per non-empty bucket."""
    bucket_ids = ((keys >> 32) * buckets >> 32).astype(np.int32)
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
    bounds = np.append(bucket_starts, len(keys))
    tails = (
        keys.astype("<u8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)[:, :key_bytes]
        .ravel()
    )
    repeated_indices = np.flatnonzero(counts > 1)
    return pa.table(
        {
            "bucket": bucket_ids[bucket_starts],
            "shard": np.full(len(bucket_starts), sender, np.int32),
            "first": bucket_starts,
            "tails": binary_column(tails, bounds * key_bytes),
            **_pack_repeated_counts(
                repeated_indices,
                counts[repeated_indices],
                np.searchsorted(repeated_indices, bounds),
            ),
        }
    )


def _pack_repeated_counts(
    places: np.ndarray, totals: np.ndarray, bounds: np.ndarray
) -> dict[str, pa.Array]:
    return {
        "places": list_column(places.astype(np.int32), bounds),
        "totals": list_column(totals.astype(int), bounds),
    }


def _unpack_repeated_counts(rows: pa.Table) -> tuple[np.ndarray, ...]:
    return tuple(
        rows[name].combine_chunks().flatten().to_numpy()
        for name in ("places", "totals")
    )


def _sum_by_key(
    reports: pa.Table, key_bytes: int, in_order: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each reported key's index into the distinct keys, the distinct keys, and their total counts."""
    tails = Texts.of(reports["tails"])
    keys = (
        np.pad(tails.data.reshape(-1, key_bytes), ((0, 0), (0, 8 - key_bytes)))
        .view("<u8")
        .ravel()
    )
    indices, totals = _unpack_repeated_counts(reports)
    offsets = tails.bounds[:-1] // key_bytes - reports["first"].to_numpy()
    counts = np.ones(len(keys))
    counts[indices + np.repeat(offsets, pc.list_value_length(reports["places"]))] = (
        totals
    )
    codes, distinct_keys = pd.factorize(keys, sort=in_order)
    return codes, distinct_keys, np.bincount(codes, counts)


def _build_replies(reports: pa.Table, totals: np.ndarray, key_bytes: int) -> pa.Table:
    sizes = pc.binary_length(reports["tails"]).to_numpy() // key_bytes
    repeated_indices = np.flatnonzero(totals > 1)
    bounds = np.searchsorted(repeated_indices, sizes_to_bounds(sizes))
    count_cols = _pack_repeated_counts(
        concat_ranges(reports["first"].to_numpy(), sizes)[repeated_indices],
        totals[repeated_indices],
        bounds,
    )
    return pa.table(
        {"bucket": reports["bucket"], "shard": reports["shard"], **count_cols}
    ).filter(np.diff(bounds) > 0)


def _lookup_counts(keys: np.ndarray, replies: pa.Table) -> np.ndarray:
    indices, totals = _unpack_repeated_counts(replies)
    sorted_keys = np.sort(keys)
    repeated_keys = pd.Index(sorted_keys[run_start_mask(sorted_keys)][indices])
    return np.append(totals, 1)[repeated_keys.get_indexer(keys)]
