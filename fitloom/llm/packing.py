"""Pack tokenised documents into as few fixed-length sequences as possible, splitting only oversized documents.

`split_into_pieces` tokenises and splits the documents, `assign_sequences` bin-packs the pieces using only their
lengths, and `assemble_sequences` concatenates the token ids.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.columns import columns
from fitloom.llm.bin_search import best_fit_decreasing, improve_packing
from fitloom.llm.ragged import (
    binary_column,
    sizes_to_bounds,
    parent_indices,
    concat_ranges,
)
from fitloom.llm.texts import Texts
from fitloom.llm.tokenization import (
    ENCODE_BYTES,
    Tokens,
    sanitize_utf8,
    broadcast_encoder,
)
from fitloom.operators.ranking import with_row_numbers
from fitloom.runtime.batches import group_indices_by_value, repartition_if_small
from fitloom.runtime.bounded import collect_single_row
from fitloom.runtime.storage import materialize

SHARD_PIECES = 16_384

_PLAN_SCHEMA = "shard long, row_no long, serial long, length long, sequence_id long, offset long, is_offered boolean"


def split_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split the result into pieces of `capacity` tokens.

    A document's first piece may be shorter. Each row has the `doc_id`, the zero-based `piece` index, the `start` and
    `length` of the piece within the document, and the token `ids` as little-endian unsigned integers of `id_bytes`
    bytes each. A token id that overflows this width raises an error.

    Null or empty text yields one piece containing only `end_id`. Rows with a null or duplicate `doc_id` are processed
    like any other.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in Texts.of(batch["text"]).slices(ENCODE_BYTES):
                yield _build_piece_batch(
                    batch["doc_id"][rows],
                    encoder().encode(texts).ended_by(end_id),
                    capacity,
                    id_bytes,
                )

    texts = repartition_if_small(
        documents.select(F.col("doc_id").cast("long"), sanitize_utf8().alias("text"))
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_sequences(
    pieces: DataFrame, capacity: int, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset`, with no gaps between pieces.

    Pieces are sorted by length and distributed round-robin into shards of at most `shard_pieces`, so each shard has
    the same length distribution as the corpus and packs nearly as well. Each shard is packed with best-fit decreasing
    and local search. The emptiest sequences are then merged into progressively fewer shards and repacked, until all
    repacking candidates are in one shard or their total free space is less than one sequence.

    Other columns are preserved; existing `sequence_id` and `offset` columns are replaced. Ties in length are broken by
    `doc_id` and `piece`, so the plan is independent of the input's physical layout. Duplicate rows are all assigned,
    and empty input returns no rows. A length that is null or not between 1 and `capacity` raises an error.
    """
    payload = pieces.drop("sequence_id", "offset")
    row_id = F.monotonically_increasing_id().alias("serial")
    materialized = materialize(
        payload.select(row_id, F.struct(columns(payload.columns)).alias("row"))
    )
    sizes = materialized.select("serial", "row.length", "row.doc_id", "row.piece")
    numbered = with_row_numbers(
        sizes, [F.desc("length"), *columns(["doc_id", "piece", "serial"])]
    )
    shard = F.col("row_no") % F.ceil(F.col("row_no_total") / shard_pieces)
    sharded = numbered.select(
        shard.alias("shard"), "row_no", "serial", F.col("length").cast("long")
    )
    plan = _plan_packing(sharded, capacity, shard_pieces)
    return materialized.join(plan, "serial").select("row.*", "sequence_id", "offset")


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, concatenated `ids`, `doc_ids`, `pieces` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            *[
                F.col(f"parts.{name}").alias(f"{name}s")
                for name in ("doc_id", "piece", "offset")
            ],
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array, tokens: Tokens, capacity: int, id_bytes: int
) -> pa.RecordBatch:
    if int(tokens.ids.max()) >> 8 * id_bytes:
        raise ValueError(
            f"The id {tokens.ids.max()} does not fit into {id_bytes} bytes"
        )
    doc_lengths = np.diff(tokens.bounds)
    piece_counts = -(-doc_lengths // capacity)
    rows = parent_indices(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    ends = doc_lengths[rows] - (piece_counts[rows] - 1 - piece_indices) * capacity
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": binary_column(
                tokens.ids.astype(f"<u{id_bytes}", copy=False),
                sizes_to_bounds(ends - starts),
            ),
        }
    )


def _plan_packing(sharded: DataFrame, capacity: int, shard_pieces: int) -> DataFrame:
    """Pack each shard, then merge and repack the emptiest sequences, at least halving the shard count each round."""

    def pack(shard_rows: pa.Table) -> pa.Table:
        return _pack_shard(shard_rows.sort_by("row_no"), capacity, shard_pieces // 2)

    free_space = F.count_if(F.col("offset") == 0) * capacity - F.sum("length")
    finalized_plans = []
    while True:
        plan = materialize(sharded.groupBy("shard").applyInArrow(pack, _PLAN_SCHEMA))
        candidates = plan.filter("is_offered")
        shard_stats = candidates.groupBy("shard").agg(
            F.count("*").alias("pieces"), free_space.alias("room")
        )
        summary = collect_single_row(
            shard_stats.agg(F.count("*"), F.max("pieces"), F.sum("room")).toDF(
                "shards", "largest", "room"
            )
        )
        if summary["shards"] < 2 or summary["room"] < capacity:
            return reduce(DataFrame.union, finalized_plans, plan)
        finalized_plans.append(plan.filter(~F.col("is_offered")))
        sharded = candidates.withColumn(
            "shard",
            F.floor(F.col("shard") / max(2, shard_pieces // summary["largest"])),
        )


def _pack_shard(pieces: pa.Table, capacity: int, max_repack_pieces: int) -> pa.Table:
    """Pack one shard's pieces into sequences and flag the emptiest sequences for repacking.

    Local search starts from the existing assignment, if any, so repacking never increases the sequence count.
    A sequence's id is the row number of its longest piece, which is unique across shards.
    """
    lengths = pieces["length"].fill_null(0).to_numpy()
    if not 0 < lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens")
    length_list = lengths.tolist()
    if "sequence_id" in pieces.column_names:
        initial_bins = [
            members.tolist()
            for _, members in group_indices_by_value(pieces["sequence_id"].to_numpy())
        ]
    else:
        initial_bins = best_fit_decreasing(length_list, capacity)
    bins = improve_packing(initial_bins, length_list, capacity)
    piece_indices = np.array([index for members in bins for index in sorted(members)])
    piece_counts = np.array([len(members) for members in bins])
    bin_starts = np.repeat(sizes_to_bounds(piece_counts)[:-1], piece_counts)
    token_offsets = sizes_to_bounds(lengths[piece_indices])
    free_space = capacity - np.diff(token_offsets[sizes_to_bounds(piece_counts)])
    return pa.table(
        {
            **{
                name: pieces[name].take(piece_indices)
                for name in ("shard", "row_no", "serial", "length")
            },
            "sequence_id": pieces["row_no"].take(piece_indices[bin_starts]),
            "offset": token_offsets[:-1] - token_offsets[bin_starts],
            "is_offered": np.repeat(
                _select_emptiest_bins(free_space, piece_counts, max_repack_pieces),
                piece_counts,
            ),
        }
    )


def _select_emptiest_bins(
    free_space: np.ndarray, piece_counts: np.ndarray, max_pieces: int
) -> np.ndarray:
    """Return a mask of the emptiest non-full bins, holding up to `max_pieces` pieces in total.

    The emptiest non-full bin is always selected, even if it alone exceeds the limit.
    """
    order = np.argsort(-free_space, kind="stable")
    num_selected = max(
        1, np.searchsorted(piece_counts[order].cumsum(), max_pieces, side="right")
    )
    return (order.argsort() < num_selected) & (free_space > 0)
