"""Skew-tolerant joins that attach per-group results to the original rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.columns import columns
from fitloom.llm.texts import text_sha256
from fitloom.operators.ranking import top_per_group
from fitloom.runtime.bounded import collect_single_row
from fitloom.runtime.storage import materialize

# Limit either broadcast to about 100 MB: each key is an id and a hash, and each Bloom filter word takes two longs.
MAX_LISTED_KEYS = 500_000
MAX_BLOOM_WORDS = 1 << 21

_MIN_SALTS = 64
_BITS_PER_ID = 3


def salted_join(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    """Left-join `groups_df`, which has few rows per key, distributing each key's rows across tasks by `salt`.

    Each group is replicated only for the salt values present in its rows, so nothing is broadcast and hot keys
    need not be known in advance. The join is null-safe.
    """
    n_salts = max(
        _MIN_SALTS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    join_key = F.struct(*keys)
    salted_df = df.withColumns(
        {"_key": join_key, "_salt": F.pmod(F.xxhash64(salt), n_salts)}
    )
    salted_keys = salted_df.select("_key", "_salt").distinct()
    replicated_df = salted_keys.join(
        groups_df.withColumn("_key", join_key).drop(*keys).hint("merge"), "_key"
    )
    return salted_df.join(replicated_df.hint("merge"), ["_key", "_salt"], "left").drop(
        "_key", "_salt"
    )


def filter_documents(
    documents: DataFrame,
    flags_df: DataFrame,
    keep_col: str,
    once: bool = False,
    max_broadcast_keys: int = MAX_LISTED_KEYS,
    max_bloom_words: int = MAX_BLOOM_WORDS,
) -> DataFrame:
    """Return the documents flagged to be kept, preserving all columns regardless of their names.

    `flags_df` has one row per document, with `doc_id`, `text_sha256` and the boolean column named by `keep_col`, where
    null means false. Rows with the same id and text are all kept if any of them is; with `once`, they are deduplicated
    to the row whose other columns sort first as a string. Null ids match each other. Empty input returns no rows.

    If at most `max_broadcast_keys` keys have rows to drop, they are broadcast to filter the texts without a shuffle.
    Otherwise, a Bloom filter of at most `max_bloom_words` words is broadcast, and only its candidate matches are
    shuffled for an exact join. Both strategies give the same result.
    """
    is_kept = F.count_if(keep_col) > 0
    key_stats = flags_df.groupBy(_key(F.col("text_sha256"))).agg(
        is_kept.alias("stays"), F.count("*").alias("copies")
    )
    drop_keys = materialize(
        key_stats.filter(~F.col("stays") | (F.lit(once) & (F.col("copies") > 1))).drop(
            "copies"
        )
    )
    counts = collect_single_row(
        drop_keys.agg(F.count("*").alias("keys"), F.count_if("stays").alias("repeated"))
    )
    keyed_df = documents.select(
        _key(text_sha256()), F.struct(columns(documents.columns)).alias("row")
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        order_by = [F.col("row").dropFields("text").cast("string")]
        return (
            top_per_group(df, order_by, ["key"], 1).select("key", "row")
            if counts["repeated"]
            else df
        )

    if counts["keys"] <= max_broadcast_keys:
        parts = [keyed_df.join(F.broadcast(drop_keys), "key", "left_anti")]
        if counts["repeated"]:
            parts.append(
                deduplicate(
                    keyed_df.join(
                        F.broadcast(drop_keys.filter("stays")), "key", "left_semi"
                    )
                )
            )
    else:
        unmatched_df, candidates_df = _split_by_bloom_filter(
            keyed_df, drop_keys, min(counts["keys"], max_bloom_words)
        )
        parts = [
            unmatched_df,
            deduplicate(candidates_df).join(
                drop_keys.filter("NOT stays").hint("merge"), "key", "left_anti"
            ),
        ]
    return reduce(DataFrame.union, parts).select("row.*")


def _key(sha256: Column) -> Column:
    return F.struct("doc_id", F.unhex(sha256).alias("digest")).alias("key")


def _split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows by id into definite non-matches and possible matches of `keys_df`. Each id uses one 64-bit word."""
    word_index = F.pmod(F.xxhash64("key.doc_id"), n_words).alias("word")
    bits = [
        F.expr(f"shiftleft(1L, hash(key.doc_id, {seed}) & 63)")
        for seed in range(_BITS_PER_ID)
    ]
    mask = reduce(Column.bitwiseOR, bits)
    bloom_filter = keys_df.groupBy(word_index).agg(F.bit_or(mask).alias("bits"))
    probed_df = df.select("*", word_index).join(
        F.broadcast(bloom_filter), "word", "left"
    )
    is_candidate = F.col("bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(~is_candidate).select(df.columns), probed_df.filter(
        is_candidate
    ).select(df.columns)
