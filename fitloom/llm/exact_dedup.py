"""Exact deduplication by merging sorted runs of digests in a binomial tree. No Python runs on the executors.

Each input partition becomes one run, sorted by digest. Each round merges every group of `fan_in` adjacent runs
into the first of them. The shuffle partitions a merged run by digest, so no single task holds all of it.
A duplicate group of any size takes only one entry per run.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.joins import filter_documents, salted_join
from fitloom.llm.texts import text_bytes, text_sha256
from fitloom.runtime.bounded import collect_single_row
from fitloom.runtime.storage import materialize

_ENTRY_KEYS = ("digest", "witness")


def find_exact_duplicates(
    documents: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 16,
    verify: Literal["sha256", "text"] = "sha256",
    digest: Column | None = None,
) -> DataFrame:
    """Group identical texts and return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` per document.

    Runs are sorted by a 64-bit `digest`. At every level, entries with equal digests are verified before merging,
    either by length and SHA-256 or by the full texts, which requires shuffling them. `keep` selects the id to retain.

    Null text is treated as empty. Exactly one row per group is `kept`, even among fully duplicate rows, which all
    count toward `group_size`. A null id is kept only if its group has no non-null id. Very long texts are hashed in
    full. Other columns are ignored, regardless of their names. Empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("A merge needs a fan-in of at least 2")
    id_order = {"smallest": F.col("doc_id"), "largest": F.bitwise_not("doc_id")}[keep]
    verification_key = {"sha256": F.unhex("text_sha256"), "text": F.col("text")}[verify]
    hashed_df = documents.select(
        "doc_id",
        text_bytes().alias("text"),
        text_sha256().alias("text_sha256"),
        (F.xxhash64(text_bytes()) if digest is None else digest)
        .cast("long")
        .alias("digest"),
    )
    merge_columns = {
        "witness": F.struct(
            F.length("text").alias("length"), verification_key.alias("proof")
        ),
        "run": F.spark_partition_id().cast("long"),
        "serial": F.monotonically_increasing_id(),
    }
    keyed_df = materialize(hashed_df.withColumns(merge_columns).drop("text"))
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        id_order.alias("preference"),
        "serial",
        "doc_id",
    )
    entries = keyed_df.select(
        "run", *_ENTRY_KEYS, sort_key.alias("keeper"), F.lit(1).alias("group_size")
    )
    n_runs = (
        collect_single_row(keyed_df.agg(F.max("run").alias("last")))["last"] or 0
    ) + 1
    return salted_join(
        keyed_df, merge_runs(entries, n_runs, fan_in), _ENTRY_KEYS, F.col("serial")
    ).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("keeper.serial") == F.col("serial")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Deduplicate by text, keeping the row that `find_exact_duplicates` selects and preserving all columns."""
    return filter_documents(
        documents, find_exact_duplicates(documents, keep), "kept", once=True
    )


def merge_runs(entries: DataFrame, n_runs: int, fan_in: int) -> DataFrame:
    """Merge the numbered runs into one entry per verified digest, with the minimum `keeper` and total `group_size`."""
    n_merged = 1
    while True:
        n_merged = min(n_merged * fan_in, n_runs)
        # `min` over structs is a sort-based aggregate: map tasks sort and combine, and reduce tasks merge.
        entries = entries.groupBy(
            F.expr(f"run div {fan_in}").alias("run"), *_ENTRY_KEYS
        ).agg(F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size"))
        if n_merged == n_runs:
            return entries.drop("run")
