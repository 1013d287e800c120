"""Token counts by field or section, computed by encoding each whole document once.

Encoding sections separately gives wrong counts, because a tokenizer merges characters across section boundaries.
Instead, token character spans are joined to section intervals, so the counts sum to the document's true token count.
"""

from collections.abc import Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.columns import column
from fitloom.llm.ragged import (
    sizes_to_bounds,
    list_column,
    parent_indices,
    concat_ranges,
    run_start_mask,
    struct_column,
)
from fitloom.llm.texts import Texts, map_texts
from fitloom.llm.tokenization import (
    CACHE_BYTES,
    Tokens,
    sanitize_utf8,
    broadcast_encoder,
)
from fitloom.runtime.batches import repartition_if_small

AllocationRule = Literal["largest_overlap", "first_character", "last_character"]

_COUNTS_SCHEMA = "array<struct<name: string, char_start: long, char_end: long, n_tokens: long, n_crossing: long>>"
_LEAD_OR_LINE_PATTERN = r"\A[^\n.!?]*+[.!?]++ ++|[^\n]++\n?|\n"


def count_section_tokens(
    documents: DataFrame,
    sections: Column,
    tokenizer_file: str,
    rule: AllocationRule = "largest_overlap",
    text: Column | str = "text",
    memory_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Count the tokens in each section of each document.

    Returns one row per section: `doc_id`, zero-based `section`, `name`, `char_start`, `char_end`, `n_tokens` and
    `n_crossing`.

    `sections` lists the consecutive parts of `text` as structs of a `name` and a `length` in characters. A token that
    overlaps several sections is allocated to just one, which also counts it in `n_crossing`. `rule` selects the section
    containing its first character, its last character, or the largest overlap, with ties going to the earlier section.
    If the tokenizer supports it, a task caches up to `memory_bytes` of encoded words. Passing 0 encodes each text
    whole, which gives the same result but is several times slower.

    Text past the listed sections becomes an extra unnamed section, and sections past the end of the text are empty.
    Null or negative lengths are treated as 0. A null text is treated as empty and produces at least one row, with zero
    tokens. Rows are counted independently, so null and duplicate ids pass through. Long texts are not truncated. Other
    columns are ignored regardless of name. Empty input produces no rows.
    """
    if rule not in AllocationRule.__args__:
        raise ValueError(f"Unknown rule {rule!r}")
    get_encoder = broadcast_encoder(
        documents.sparkSession,
        tokenizer_file,
        with_spans=True,
        memory_bytes=memory_bytes,
    )

    def count_batch(
        texts: Texts, section_lists: pa.ListArray, char_counts: pa.Array
    ) -> pa.Array:
        return _count(
            get_encoder().encode(texts),
            section_lists,
            char_counts.fill_null(0).to_numpy(),
            rule,
        )

    df = repartition_if_small(
        documents.select(
            "doc_id", sanitize_utf8(text).alias("text"), sections.alias("sections")
        )
    )
    counts = map_texts(
        count_batch, _COUNTS_SCHEMA, "text", F.col("sections"), F.length("text")
    )
    exploded_df = df.select("doc_id", counts.alias("counts")).select(
        "doc_id", F.posexplode("counts")
    )
    return exploded_df.select("doc_id", F.col("pos").alias("section"), "col.*")


def lead_and_paragraphs(text: Column | str = "text") -> Column:
    """Split plain text into sections: the first sentence as `lead`, then each line and its newline as a `paragraph`."""

    def to_section(part: Column, index: Column) -> Column:
        return _section_struct(F.when(index == 0, "lead").otherwise("paragraph"), part)

    return F.transform(
        F.regexp_extract_all(text, F.lit(_LEAD_OR_LINE_PATTERN), 0), to_section
    )


def concat_fields(
    names: Sequence[str], separator: str = "\n\n"
) -> tuple[Column, Column]:
    """Concatenate columns and return the text and its sections: named fields with unnamed separators between them."""
    values = [F.coalesce(column(name), F.lit("")) for name in names]
    sep_section = _section_struct(F.lit(None).cast("string"), F.lit(separator))
    fields = [_section_struct(F.lit(name), value) for name, value in zip(names, values)]
    return F.concat_ws(separator, *values), F.array(
        [part for field in fields for part in (sep_section, field)][1:]
    )


def _section_struct(name: Column, text: Column) -> Column:
    return F.struct(name.alias("name"), F.length(text).alias("length"))


def _count(
    tokens: Tokens, lists: pa.ListArray, char_counts: np.ndarray, rule: AllocationRule
) -> pa.ListArray:
    """Count tokens per section, using batch-wide character offsets so one interval join covers all documents."""
    doc_offsets = sizes_to_bounds(char_counts)
    names, lengths = (
        lists.flatten().flatten()[lists.type.value_type.get_field_index(f)]
        for f in ("name", "length")
    )
    section_counts = lists.value_lengths().fill_null(0).to_numpy()
    list_ends = sizes_to_bounds(section_counts)[1:]

    # Append a trailing section to every document to cover any remaining text.
    rows = parent_indices(section_counts + 1)
    section_bounds = sizes_to_bounds(section_counts + 1)
    cum_lengths = sizes_to_bounds(
        np.insert(
            np.maximum(lengths.fill_null(0).to_numpy(), 0), list_ends, char_counts
        )
    )
    ends = doc_offsets[rows] + np.minimum(
        cum_lengths[1:] - cum_lengths[section_bounds[rows]], char_counts[rows]
    )
    starts = np.append(0, ends[:-1])
    name_indices = np.insert(np.arange(len(names)), list_ends, -1)

    span_offsets = np.repeat(doc_offsets[:-1], np.diff(tokens.bounds))
    assignments, crossing = _allocate_tokens(
        tokens.spans, span_offsets, starts, ends, rule
    )
    output_mask = (name_indices >= 0) | (ends > starts) | (section_counts[rows] == 0)
    section_stats = struct_column(
        name=names.cast(pa.string()).take(
            pa.array(name_indices, mask=name_indices < 0)
        ),
        char_start=starts - doc_offsets[rows],
        char_end=ends - doc_offsets[rows],
        n_tokens=np.bincount(assignments, minlength=len(rows)),
        n_crossing=np.bincount(assignments[crossing], minlength=len(rows)),
    )
    return list_column(
        section_stats.filter(output_mask), sizes_to_bounds(output_mask)[section_bounds]
    )


def _allocate_tokens(
    spans: np.ndarray,
    span_offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: AllocationRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index and the indices of tokens that cross a section boundary.

    An empty span is treated as the preceding character.
    """
    last_chars = np.maximum(spans[:, 1], 1) - 1 + span_offsets
    first_chars = np.minimum(spans[:, 0] + span_offsets, last_chars)
    assignments = np.searchsorted(ends, first_chars, "right")
    crossing = np.flatnonzero(last_chars >= ends[assignments])

    n_spanned = (
        np.searchsorted(ends, last_chars[crossing], "right") - assignments[crossing] + 1
    )
    token_idx = np.repeat(crossing, n_spanned)
    section_idx = concat_ranges(assignments[crossing], n_spanned)
    overlap = np.minimum(last_chars[token_idx] + 1, ends[section_idx])
    overlap -= np.maximum(first_chars[token_idx], starts[section_idx])
    sort_key = {
        "largest_overlap": -overlap,
        "first_character": section_idx,
        "last_character": -section_idx,
    }[rule]
    order = np.lexsort([sort_key, token_idx])
    assignments[crossing] = section_idx[order][run_start_mask(token_idx)]
    return assignments, crossing
