"""Near-duplicate detection with weighted MinHash.

Uses TF-IDF shingles, consistent weighted sampling, LSH banding, and exact verification. Duplicate clusters are the
connected components of all pairs that share an LSH bucket and meet the weighted Jaccard similarity threshold. Bucket
sizes are not capped, and the pairs within a bucket are never materialized:

1. Identical texts are deduplicated. A text with too much of its weight in unique shingles cannot meet the threshold
   with any other text, so it gets no signature.
2. Each bucket's leader, the member with the highest fraction of shared weight, is compared with the other members.
   This links almost all duplicates.
3. If a bucket still spans several clusters, the members outside its largest cluster are compared with all members
   of other clusters until one edge to each cluster is found.

For comparison, texts are partitioned into blocks of bounded size, and each text is replicated to every block that
contains one of its candidates.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.components import connected_components
from fitloom.llm.joins import filter_documents, salted_join
from fitloom.llm.ragged import (
    binary_column,
    sizes_to_bounds,
    list_column,
    parent_indices,
)
from fitloom.llm.shards import (
    MIN_SHARDS,
    ROW_BYTES,
    SHARD_BYTES,
    TAIL_BYTES,
    partition_round_robin,
    shard_count,
    shard_for_key,
    with_corpus_counts,
)
from fitloom.llm.texts import Texts, text_bytes, text_sha256
from fitloom.llm.weighted_jaccard import find_verified_links
from fitloom.llm.weighted_minhash import Shingles, band_keys, minhash_signature, tf_idf
from fitloom.runtime.bounded import collect_single_row
from fitloom.runtime.storage import materialize, release, scratch_scope

# `features` and `weights` store only shingles shared with another text. Unique shingles contribute only to `total`.
_VECTORS_SCHEMA = "node binary, total double, shared double, buckets array<long>, features binary, weights binary"

# Weights are single precision, so a similarity exactly at the threshold may be computed this far below it.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class MinHashSearch:
    """Texts are near duplicates if their weighted Jaccard similarity over word shingles is at least `threshold`.

    With the default 24 `bands` of 5 `band_rows`, a pair with similarity 0.8 shares a bucket with 99.99% probability.
    Each task processes about `shard_bytes` of text at a time. Texts are tokenized by `Texts.words` and weighted by
    `tf_idf`.

    Document frequencies are counted on `tail_bytes` of each shingle's hash. With five bytes, collisions underweight
    about one shingle in a million; eight make the counts exact but shuffle three more bytes per shingle.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_rows: int = 5
    shard_bytes: int = SHARD_BYTES
    tail_bytes: int = TAIL_BYTES


def find_near_duplicates(
    documents: DataFrame, search: MinHashSearch = MinHashSearch()
) -> DataFrame:
    """Return each document's `doc_id`, `class_id` (its cluster's minimum id), `class_size`, `kept`, and `text_sha256`.

    Null text is treated as empty. Identical texts always share a cluster, and a text without words is never clustered
    with a different text. `kept` marks the minimum id, with ties broken by the minimum text hash, so duplicate rows get
    the same result; all of them count toward `class_size`. A null id is kept only if its cluster has no other id. Long
    texts are not truncated. Other columns are ignored regardless of their names. Empty input produces empty output.
    """
    node = F.unhex(text_sha256()).alias("node")
    with scratch_scope() as intermediates:
        nodes_df = materialize(
            documents.select(
                "doc_id", node, (F.length(text_bytes()) + ROW_BYTES).alias("bytes")
            )
        )
        roots_df = _cluster_vectors(
            materialize(_vectors(documents, nodes_df, search), free_shuffles=True),
            search,
        )
    labelled_df = salted_join(nodes_df, roots_df, ["node"], F.col("doc_id")).withColumn(
        "root", F.coalesce("root", "node")
    )
    members_df = materialize(labelled_df.drop("bytes"))
    release(*intermediates)

    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "node")
    clusters_df = members_df.groupBy("root").agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("class_size")
    )
    return salted_join(members_df, clusters_df, ["root"], sort_key).select(
        "doc_id",
        F.col("keeper.doc_id").alias("class_id"),
        "class_size",
        (sort_key == F.col("keeper")).alias("kept"),
        F.lower(F.hex("node")).alias("text_sha256"),
    )


def drop_near_duplicates(
    documents: DataFrame, search: MinHashSearch = MinHashSearch()
) -> DataFrame:
    """Keep exactly one document per cluster, as selected by `find_near_duplicates`, preserving all columns."""
    return filter_documents(
        documents, find_near_duplicates(documents, search), "kept", once=True
    )


def _vectors(
    documents: DataFrame, nodes_df: DataFrame, search: MinHashSearch
) -> DataFrame:
    """Compute the weighted shingles and LSH buckets of each distinct text that could have a near duplicate."""
    distinct_df = nodes_df.select("node", "bytes").distinct()
    stats = collect_single_row(
        distinct_df.agg(F.count("*").alias("texts"), F.sum("bytes").alias("bytes"))
    )
    num_shards = shard_count(stats["bytes"], search.shard_bytes, MIN_SHARDS)

    def deduplicate_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch({"text": batch["text"].unique()}) for batch in batches)

    def build_shingles(shard: pa.Table) -> Shingles:
        return Shingles.of(Texts.of(shard["text"]), search.shingle_words)

    def build_signatures(shingles: Shingles, doc_freqs: np.ndarray) -> pa.Table:
        return _compute_signatures(
            shingles,
            doc_freqs > 1,
            tf_idf(shingles.counts, doc_freqs, stats["texts"]),
            search,
        )

    texts_df = documents.select(text_bytes().alias("text")).mapInArrow(
        deduplicate_per_batch, "text binary"
    )
    shards_df = partition_round_robin(
        texts_df.withColumn("shard", shard_for_key(num_shards, "text")),
        "shard",
        num_shards,
    ).distinct()
    vectors_df = with_corpus_counts(
        shards_df,
        num_shards,
        build_shingles,
        build_signatures,
        _VECTORS_SCHEMA,
        tail_bytes=search.tail_bytes,
    )
    return vectors_df.withColumn(
        "bytes", F.length("features") + F.length("weights") + ROW_BYTES * search.bands
    )


def _compute_signatures(
    shingles: Shingles,
    is_shared: np.ndarray,
    weights: np.ndarray,
    search: MinHashSearch,
) -> pa.Table:
    texts = shingles.texts
    rows = parent_indices(np.diff(shingles.bounds))
    total, shared = (
        np.bincount(rows, values, len(texts)).astype(float)
        for values in (weights, weights * is_shared)
    )
    is_candidate = (shared > 0) & (
        shared >= (search.threshold - _ROUNDING_TOLERANCE) * total
    )
    candidates = np.flatnonzero(is_candidate)
    nodes = []
    buckets = np.empty((len(candidates), search.bands), np.int64)
    for i, row in enumerate(candidates):
        span = slice(*shingles.bounds[row : row + 2])
        signature = minhash_signature(
            shingles.keys[span], weights[span], search.bands * search.band_rows
        )
        buckets[i] = band_keys(signature, search.bands)
        nodes.append(
            hashlib.sha256(texts.data[slice(*texts.bounds[row : row + 2])]).digest()
        )
    should_store = is_shared & is_candidate[rows]
    bounds = sizes_to_bounds(
        np.bincount(rows[should_store], minlength=len(texts))[candidates]
    )
    return pa.table(
        {
            "node": pa.array(nodes, pa.binary()),
            "total": total[candidates],
            "shared": shared[candidates],
            "buckets": list_column(
                buckets.ravel(), np.arange(len(candidates) + 1) * search.bands
            ),
            "features": binary_column(shingles.keys[should_store], bounds),
            "weights": binary_column(weights[should_store], bounds),
        }
    )


def _cluster_vectors(vectors_df: DataFrame, search: MinHashSearch) -> DataFrame:
    """Map each linked `node` to the `root` of its cluster."""
    total_bytes = collect_single_row(vectors_df.agg(F.sum("bytes").alias("bytes")))[
        "bytes"
    ]
    num_blocks = shard_count(total_bytes, search.shard_bytes, MIN_SHARDS)
    blocks_df = vectors_df.withColumn("block", shard_for_key(num_blocks, "node"))
    shared_fraction = (F.col("shared") / F.col("total")).alias("typicality")
    members_df = blocks_df.select(
        "node", "block", "bytes", shared_fraction, F.explode("buckets").alias("bucket")
    )

    leader = F.max(F.struct("typicality", "node", "bytes")).alias("leader")
    leaders_df = (
        members_df.groupBy("bucket")
        .agg(leader, F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    with_leader_df = salted_join(members_df, leaders_df, ["bucket"], F.col("node"))
    pairs_df = materialize(
        with_leader_df.filter(F.col("node") != F.col("leader.node")).drop("typicality")
    )
    singleton_dfs = [
        df.withColumn("root", F.col("node"))
        for df in (pairs_df.select("leader.*", "block"), pairs_df)
    ]
    roots_df = connected_components(
        _compare_candidates(vectors_df, *singleton_dfs, search)
    )

    remaining_df = pairs_df.filter(F.col("size") > 2).join(
        roots_df.hint("merge"), "node", "left"
    )
    labelled_df = materialize(
        remaining_df.withColumn("root", F.coalesce("root", "node"))
    )
    sizes_df = labelled_df.groupBy("bucket", "root").count()
    largest_root = F.max(F.struct("count", "root")).root.alias("largest")
    mixed_df = (
        sizes_df.groupBy("bucket")
        .agg(largest_root, F.count("*").alias("classes"))
        .filter(F.col("classes") > 1)
    )
    unresolved_df = materialize(
        salted_join(labelled_df, mixed_df, ["bucket"], F.col("node")).filter(
            F.col("classes") > 1
        )
    )
    if not unresolved_df.isEmpty():
        minority_df = unresolved_df.filter(F.col("root") != F.col("largest")).select(
            "bucket", "node", "root", "bytes"
        )
        probe_df = salted_join(
            minority_df,
            unresolved_df.select("bucket", "block").distinct(),
            ["bucket"],
            F.col("node"),
        )
        edges_df = _compare_candidates(vectors_df, probe_df, unresolved_df, search)
        roots_df = connected_components(roots_df.union(edges_df))
    return roots_df


def _compare_candidates(
    vectors_df: DataFrame,
    probe_df: DataFrame,
    build_df: DataFrame,
    search: MinHashSearch,
) -> DataFrame:
    """Compare each probe row with the build rows in its `block` that share a bucket, and return linked root pairs.

    If a block has too many probe rows for one task, they are split into batches identified by `wave`.
    """
    key_cols = ["node", "root", "block"]
    distinct_probe_df = materialize(probe_df.select(*key_cols, "bytes").distinct())
    sizes_df = distinct_probe_df.groupBy("block").agg(F.sum("bytes").alias("bytes"))
    num_batches = shard_count(
        collect_single_row(sizes_df.agg(F.max("bytes").alias("bytes")))["bytes"],
        4 * search.shard_bytes,
    )
    batch_ids = F.explode(F.sequence(F.lit(0), F.lit(num_batches - 1)))
    batched_probe_df = distinct_probe_df.select(
        *key_cols,
        shard_for_key(num_batches, "node").alias("wave"),
        F.lit(True).alias("visits")
    )
    replicated_df = (
        build_df.select(key_cols).distinct().select(*key_cols, batch_ids, F.lit(False))
    )

    def compare_group(group: pa.Table) -> pa.Table:
        sides = group.filter(pc.invert(group["visits"])), group.filter(group["visits"])
        return find_verified_links(*sides, search.threshold - _ROUNDING_TOLERANCE)

    groups = (
        batched_probe_df.union(replicated_df)
        .join(vectors_df.hint("merge"), "node")
        .groupBy("block", "wave")
    )
    return groups.applyInArrow(compare_group, "one binary, other binary")
