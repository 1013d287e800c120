"""Detect benchmark contamination in training documents, using one FM-index per corpus shard.

The corpus is not shuffled: each task indexes its own documents, a few megabytes at a time, and searches
each index for all phrases. A benchmark too large to broadcast at once is searched block by block.
"""

import string
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.columns import columns
from fitloom.llm.fm_index import ABSENT, PADDING, FMIndex
from fitloom.llm.ragged import (
    sizes_to_bounds,
    list_column,
    merge_spans,
    parent_indices,
    concat_ranges,
    struct_column,
)
from fitloom.llm.shards import ROW_BYTES, shard_count, shard_for_key
from fitloom.llm.texts import SLICE_BYTES, Texts, map_texts, text_sha256, remove_spans
from fitloom.runtime.batches import shared
from fitloom.runtime.bounded import collect_single_row
from fitloom.runtime.storage import materialize, release

BLOCK_BYTES = 64 << 20

# After lowercasing A-Z, a word is a run of any characters except ASCII control characters, spaces and punctuation.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
_DOCUMENT_END = 1
_FIRST_WORD = 2


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    phrase_words: int = 10,
    shard_bytes: int = SLICE_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document describing its matches with phrases from `benchmark` (`item_id`, `text`).

    A phrase is any `phrase_words` consecutive words of an item, or all words of a shorter item. Matching ignores ASCII
    case, whitespace and punctuation. The result has `doc_id`, `n_words`, `n_hit`, `contaminated`, the sorted
    distinct `item_ids`, the merged `spans` to remove (half-open, in words and in UTF-8 bytes), and `clean_text`,
    the text with those spans removed.

    Null or empty texts have no words and are unchanged. Rows are evaluated independently, so null and duplicate ids
    are preserved. Items that share an id count as one; items with a null id still match but are omitted from
    `item_ids`. An empty benchmark matches nothing, and an empty corpus returns no rows. Very long texts are indexed
    without splitting. Other columns are ignored, regardless of their names.
    """
    matches_df = _with_matches(
        documents.select("doc_id", "text"),
        benchmark,
        phrase_words,
        shard_bytes,
        block_bytes,
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return matches_df.select(
        "row.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        (F.size("spans") > 0).alias("contaminated"),
        "item_ids",
        "spans",
        remove_spans(F.col("row.text"), F.col("spans")).alias("clean_text"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, phrase_words: int = 10
) -> DataFrame:
    """Drop the documents that `find_contamination` flags as contaminated, preserving all columns."""
    matches_df = _with_matches(
        documents, benchmark, phrase_words, SLICE_BYTES, BLOCK_BYTES
    )
    return matches_df.filter(F.size("spans") == 0).select("row.*")


def _with_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    phrase_words: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Return each document as a `row` struct, along with its `n_words`, `spans` and `item_ids`."""
    spark = documents.sparkSession
    phrases = materialize(_extract_phrases(benchmark, phrase_words))
    n_bytes = collect_single_row(
        phrases.agg(F.sum(F.octet_length("phrase") + ROW_BYTES).alias("bytes"))
    )["bytes"]
    n_blocks = shard_count(n_bytes, block_bytes)
    schema = f"n_words long, spans {_SPANS_SCHEMA}, item_ids array<{phrases.schema['item_id'].dataType.simpleString()}>"

    def collect_block(block_id: int) -> dict:
        return _build_phrase_block(
            phrases.filter(
                shard_for_key(n_blocks, "phrase", "item_id") == block_id
            ).toArrow(),
            phrase_words,
        )

    def search_block(block_bc: Broadcast) -> DataFrame:
        matches = map_texts(
            lambda texts: _search_shard(texts, **block_bc.value),
            schema,
            "text",
            max_bytes=shard_bytes,
        )
        searched_df = documents.select(
            F.struct(columns(documents.columns)).alias("row"), matches.alias("found")
        )
        return searched_df.select("row", "found.*")

    join_key = F.struct("row.doc_id", text_sha256("row.text").alias("text_sha256"))
    block_dfs = []
    for block_id in range(1, n_blocks):
        with shared(spark, collect_block(block_id)) as block_bc:
            block_df = search_block(block_bc).filter(F.size("spans") > 0)
            block_dfs.append(
                materialize(
                    block_df.select(
                        join_key.alias("key"), "spans", "item_ids"
                    ).distinct()
                )
            )
    matches_df = search_block(spark.sparkContext.broadcast(collect_block(0)))
    release(phrases)
    if block_dfs:
        matches_df = _merge_blocks(
            matches_df.withColumn("key", join_key), reduce(DataFrame.union, block_dfs)
        )
    return matches_df.withColumn("item_ids", F.sort_array(F.array_compact("item_ids")))


def _extract_phrases(benchmark: DataFrame, phrase_words: int) -> DataFrame:
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    items = benchmark.select(
        "item_id",
        F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.lit(1), F.size("words") - phrase_words + 1)
    )
    phrases = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, phrase_words), " ")
    )
    return (
        items.filter(F.size("words") > 0)
        .select("item_id", F.explode(phrases).alias("phrase"))
        .distinct()
    )


def _build_phrase_block(table: pa.Table, phrase_words: int) -> dict:
    """Encode each distinct phrase as a row of vocabulary indices, and list the items that contain it."""
    phrases = table["phrase"].combine_chunks().dictionary_encode()
    items = table["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    words = Texts.of(phrases.dictionary).words()
    lengths = np.diff(words.bounds)
    word_ids = np.full((len(lengths), phrase_words), len(words.vocabulary), np.int32)
    word_ids[parent_indices(lengths), concat_ranges(0, lengths)] = words.codes
    phrase_ids = phrases.indices.to_numpy()
    postings = list_column(
        items.indices.take(np.argsort(phrase_ids)),
        sizes_to_bounds(np.bincount(phrase_ids)),
    )
    return {
        "vocabulary": words.vocabulary,
        "spelling": word_ids,
        "holders": postings,
        "item_ids": items.dictionary,
    }


def _search_shard(
    texts: Texts,
    vocabulary: pa.Array,
    spelling: np.ndarray,
    holders: pa.ListArray,
    item_ids: pa.Array,
) -> pa.StructArray:
    words = texts.words()
    index = FMIndex(
        np.insert(words.codes + _FIRST_WORD, words.bounds[1:], _DOCUMENT_END)
    )
    symbols = (
        pc.add(pc.index_in(vocabulary, words.vocabulary), _FIRST_WORD)
        .fill_null(ABSENT)
        .to_numpy()
    )
    first_rows, counts = index.search(
        np.append(symbols, PADDING).astype(np.int32)[spelling]
    )
    phrase_ids = parent_indices(counts)
    starts = index.locate(concat_ranges(first_rows, counts))
    ends = starts + (spelling[phrase_ids] < len(vocabulary)).sum(axis=1)

    # Index positions count both the preceding words and the preceding end-of-document markers.
    doc_range = np.arange(len(texts) + 1)
    document_ends = (words.bounds + doc_range)[1:]
    span_starts, span_ends = merge_spans(starts, ends)
    doc_indices = np.searchsorted(document_ends, span_starts, "right")
    span_starts = span_starts - doc_indices
    span_ends = span_ends - doc_indices
    spans = struct_column(
        first_word=span_starts - words.bounds[doc_indices],
        end_word=span_ends - words.bounds[doc_indices],
        start=words.byte_starts[span_starts] - texts.bounds[doc_indices],
        end=words.byte_ends[span_ends - 1] - texts.bounds[doc_indices],
    )
    sort_order = np.argsort(starts)
    phrases_by_doc = np.split(
        phrase_ids[sort_order], np.searchsorted(starts[sort_order], document_ends[:-1])
    )
    empty = np.empty(0, np.int32)
    items = [
        np.unique(holders.take(np.unique(ids)).flatten()) if len(ids) else empty
        for ids in phrases_by_doc
    ]
    return struct_column(
        n_words=np.diff(words.bounds),
        spans=list_column(spans, np.searchsorted(doc_indices, doc_range)),
        item_ids=list_column(
            item_ids.take(np.concatenate(items)),
            sizes_to_bounds([len(ids) for ids in items]),
        ),
    )


def _merge_blocks(matches_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Merge in the matches from previous benchmark blocks. A document has at most one row per block."""
    names = ("spans", "item_ids")
    agg_df = previous_df.groupBy("key").agg(
        *[F.flatten(F.collect_list(name)).alias(f"more_{name}") for name in names]
    )
    spans, item_ids = (
        F.array_union(name, F.coalesce(f"more_{name}", name)) for name in names
    )

    def merge_next_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end_word", span.end_word).withField("end", span.end)
        return (
            F.when(span.end_word <= last.end_word, acc)
            .when(
                span.first_word <= last.end_word,
                F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended),
            )
            .otherwise(F.array_append(acc, span))
        )

    merged_spans = F.aggregate(
        F.sort_array(spans), F.array().cast(_SPANS_SCHEMA), merge_next_span
    )
    joined_df = matches_df.join(agg_df, "key", "left")
    return joined_df.select(
        "row", "n_words", merged_spans.alias("spans"), item_ids.alias("item_ids")
    )
