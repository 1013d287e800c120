"""Parallel reader for multiline CSV files, whose quoted fields contain line breaks.

Whether a line feed ends a record depends on all preceding quotes, so Spark's built-in reader uses one task per file.
Here each task packs its input splits into chunks and counts lines and quotes. Running totals of those counts give each
chunk's starting line number and whether it starts inside quotes. Each chunk is then split into records within its
partition. Only fragments of records that cross a chunk boundary are shuffled.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from fitloom.operators.ranking import with_running_totals
from fitloom.runtime.bounded import join_lookup, collect_single_row
from fitloom.runtime.storage import materialize, release
from fitloom.sources.lines import ParseResult

# Block size, in lines, for assigning record numbers to a file's fragments.
_LINES_PER_BLOCK = 1 << 28
_CHUNK_BYTES = 1 << 19

_SPLIT_KEY = ["file_id", "split_start"]
_RECORD_KEY = ["file_id", "first_line"]
_CHUNK_SCHEMA = "file_id string, split_start long, lines_before long, quotes_before long, lines int, quotes int, data binary"
_FRAGMENT_SCHEMA = (
    "file_id string, first_line long, opens boolean, closes boolean, text binary"
)


def read_quoted_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    sep: str = ",",
    max_record_bytes: int = 1 << 29,
) -> ParseResult:
    """Read UTF-8 CSV files with a header into records keyed by `file_id` (the path) and `first_line`.

    Quoted text is literal, except that a doubled quote is an escaped quote. Backslash is not an escape character. An
    empty field is null, but `""` is an empty string. Records end in LF or CRLF. Blank lines between records are
    skipped, unless there is only one column.

    All files must have the same header. A `schema` selects and casts columns by name; without one, a column whose values
    are all unquoted longs, doubles or booleans is inferred as that type. A record is rejected with reason
    `unclosed_quote`, `stray_quote`, `wrong_field_count`, `bad_<column>`, or `too_long` if its merged fragments
    would exceed `max_record_bytes`. `line` is null for `unclosed_quote` and `too_long` rejects.
    """
    if len(sep) != 1 or sep in '"\r\n':
        raise ValueError(
            "The separator must be one character other than a quote or a line break"
        )
    chunks = materialize(_read_chunks(spark, path))
    chunks_with_offsets = _with_file_offsets(chunks)
    fragments = materialize(_split_chunks(chunks_with_offsets, whole=False))
    merged, merge_rejects = _merge_fragments(fragments, max_record_bytes)
    raw_records = (
        _split_chunks(chunks_with_offsets, whole=True)
        .select(merged.columns)
        .union(merged)
    )
    tokenized = materialize(
        raw_records.select(*_RECORD_KEY, _fields(F.col("text"), sep).alias("fields"))
    )
    release(chunks, fragments)

    header = _parse_header(tokenized) or (schema.names if schema else [])
    data_rows = tokenized.filter(
        (F.col("first_line") > 1)
        & ((F.col("fields") != F.lit([""])) | (len(header) == 1))
    )
    schema = schema or _infer_schema(data_rows, header)
    if missing_cols := [name for name in schema.names if name not in header]:
        raise ValueError(f"The files have no column {', '.join(missing_cols)}")

    has_stray_quote = F.exists(
        "fields", lambda field: ~field.rlike(r'^(?:(?:"[^"]*+")++|[^"]*+)\z')
    )
    reason = F.when(has_stray_quote, "stray_quote").when(
        F.size("fields") != len(header), "wrong_field_count"
    )
    typed_cols = []
    for field in schema:
        text = _unquote(F.get("fields", header.index(field.name)))
        typed_cols.append(_try_cast(text, field.dataType).alias(field.name))
        if not isinstance(field.dataType, StringType):
            reason = reason.when(
                (text != "") & _try_cast(text, field.dataType).isNull(),
                f"bad_{field.name}",
            )
    validated = data_rows.withColumn("reason", reason)
    rejects = validated.filter(F.isnotnull("reason")).select(
        *_RECORD_KEY, F.array_join("fields", sep).alias("line"), "reason"
    )
    rejects = rejects.unionByName(
        merge_rejects, allowMissingColumns=True
    ).withColumnRenamed("first_line", "line_no")
    return ParseResult(
        validated.filter(F.isnull("reason")).select(*_RECORD_KEY, *typed_cols), rejects
    )


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read chunks of complete, LF-terminated lines, each with its line and quote offsets within its input split."""

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_split, next_offset = None, (0, 0)
        for batch in batches:
            is_new_split = pc.or_(
                *[
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in _SPLIT_KEY
                ]
            )
            is_chunk_full = (
                np.diff(np.cumsum(pc.binary_length(batch["line"])) // _CHUNK_BYTES) > 0
            )
            bounds = np.r_[
                0,
                np.flatnonzero(is_chunk_full | np.asarray(is_new_split)) + 1,
                len(batch),
            ].astype(np.int32)
            data = pc.binary_join(pa.ListArray.from_arrays(bounds, batch["line"]), b"")
            splits = batch.select(_SPLIT_KEY).take(bounds[:-1])
            counts = (np.diff(bounds), pc.count_substring(data, '"'))
            offsets = []
            for split, chunk_counts in zip(
                splits.to_pylist(), np.column_stack(counts).astype(np.int64)
            ):
                offsets.append(next_offset if split == prev_split else (0, 0))
                prev_split = split
                next_offset = offsets[-1] + chunk_counts
            yield pa.record_batch(
                [*splits, *np.transpose(offsets), *counts, data], column_names
            )

    column_names = StructType.fromDDL(_CHUNK_SCHEMA).names
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.concat("value", F.lit("\n")).cast("binary").alias("line"),
    )
    return lines.mapInArrow(pack_chunks, _CHUNK_SCHEMA)


def _with_file_offsets(chunks: DataFrame) -> DataFrame:
    """Convert each chunk's line and quote offsets from split-relative to file-relative."""
    count_cols = ("lines", "quotes")
    splits = chunks.groupBy(_SPLIT_KEY).agg(
        F.count("*").alias("chunks"), *[F.sum(name).alias(name) for name in count_cols]
    )
    total_exprs = {f"{name}_so_far": F.col(name) for name in count_cols}
    running_totals = with_running_totals(
        splits, [F.col("split_start")], total_exprs, ["file_id"], F.col("split_start")
    )
    offset_cols = [
        (F.col(f"{name}_so_far") - F.col(name)).alias(f"earlier_{name}")
        for name in count_cols
    ]
    split_offsets = running_totals.filter(F.col("split_start") > 0).select(
        F.struct(_SPLIT_KEY).alias("split"), "chunks", *offset_cols
    )
    joined = join_lookup(
        chunks.withColumn("split", F.struct(_SPLIT_KEY)),
        materialize(split_offsets),
        "split",
        "chunks",
    )
    return joined.withColumns(
        {
            f"{n}_before": F.col(f"{n}_before") + F.zeroifnull(f"earlier_{n}")
            for n in count_cols
        }
    )


def _split_chunks(chunks: DataFrame, whole: bool) -> DataFrame:
    """Split chunks at unquoted line feeds. Return complete records if `whole`, otherwise the boundary fragments."""

    def split_chunk(chunk: dict) -> pa.RecordBatch:
        data = np.frombuffer(chunk["data"], np.uint8)
        newlines = np.flatnonzero(data == ord("\n"))
        is_unquoted = (
            chunk["quotes_before"]
            + np.searchsorted(np.flatnonzero(data == ord('"')), newlines)
        ) % 2 == 0
        end_lines = np.append(np.flatnonzero(is_unquoted[:-1]), len(newlines) - 1)
        offsets = pa.py_buffer(np.r_[0, newlines[end_lines] + 1].astype(np.int32))
        segments = {
            "file_id": pa.repeat(chunk["file_id"], len(end_lines)),
            "first_line": chunk["lines_before"] + np.r_[1, end_lines[:-1] + 2],
            "opens": np.r_[
                chunk["quotes_before"] % 2 == 0, is_unquoted[end_lines[:-1]]
            ],
            "closes": is_unquoted[end_lines],
            "text": pa.Array.from_buffers(
                pa.binary(), len(end_lines), [None, offsets, pa.py_buffer(data)]
            ),
        }
        return pa.record_batch(segments).filter(
            (segments["opens"] & segments["closes"]) == whole
        )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            split_chunk(batch[i : i + 1].to_pylist()[0])
            for batch in batches
            for i in range(len(batch))
        )

    segments = chunks.select(
        "file_id", "lines_before", "quotes_before", "data"
    ).mapInArrow(split_batches, _FRAGMENT_SCHEMA)
    return segments.withColumn("text", F.col("text").cast("string"))


def _merge_fragments(
    fragments: DataFrame, max_record_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Merge fragments and return `(records, rejects)`. Unclosed or oversized records are rejected before merging."""
    first_line = F.col("first_line")
    group_cols = ["file_id", "record_no"]
    record_starts = {"record_no": F.col("opens").cast("int")}
    numbered = with_running_totals(
        fragments,
        [first_line],
        record_starts,
        ["file_id"],
        F.floor(first_line / _LINES_PER_BLOCK),
    )
    is_too_long = F.sum(F.octet_length("text")) > max_record_bytes
    reason = (
        F.when(~F.bool_or("closes"), "unclosed_quote")
        .when(is_too_long, "too_long")
        .alias("reason")
    )
    validated = numbered.groupBy(group_cols).agg(
        F.min(first_line).alias("first_line"), F.count("*").alias("pieces"), reason
    )
    rejects = materialize(validated.dropna().withColumn("record", F.struct(group_cols)))
    keyed = numbered.withColumn("record", F.struct(group_cols))
    valid_fragments = join_lookup(
        keyed, rejects.select("record", "pieces", "reason"), "record", "pieces"
    ).filter(F.isnull("reason"))
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct(first_line, "text"))).text, ""
    )
    records = valid_fragments.groupBy(group_cols).agg(
        F.min(first_line).alias("first_line"), text.alias("text")
    )
    return records.select(*_RECORD_KEY, "text"), rejects.select(*_RECORD_KEY, "reason")


def _fields(record: Column, sep: str) -> Column:
    """Split a record into fields, keeping quotes. Possessive quantifiers avoid stack overflow on long fields."""
    stripped = F.left(
        record, F.length(record) - F.when(record.endswith("\r\n"), 2).otherwise(1)
    )
    return F.regexp_extract_all(
        F.concat(stripped, F.lit(sep)),
        F.lit(f'((?:[^"{re.escape(sep)}]++|"[^"]*+")*+)(?s:.)'),
        1,
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def _try_cast(text: Column, data_type: DataType) -> Column:
    """Cast text, returning null on failure. Timestamps without a zone are UTC regardless of the session time zone."""
    if isinstance(data_type, TimestampType):
        return F.from_json(
            F.to_json(F.array(text)), "array<timestamp>", {"timeZone": "UTC"}
        )[0]
    return text.try_cast(data_type)


def _parse_header(tokenized: DataFrame) -> list[str]:
    names_col = F.transform(
        "fields", lambda field: F.coalesce(_unquote(field), F.lit(""))
    ).alias("names")
    headers = (
        tokenized.filter(F.col("first_line") == 1)
        .groupBy(names_col)
        .agg(F.min("file_id").alias("file_id"))
        .head(2)
    )
    if len(headers) > 1:
        raise ValueError(
            f"{headers[0].file_id} and {headers[1].file_id} have different headers"
        )
    header = headers[0].names if headers else []
    if len({name.lower() for name in [*header, *_RECORD_KEY]}) < len(header) + len(
        _RECORD_KEY
    ):
        raise ValueError(
            f"Column names must differ from each other, and from {' and '.join(_RECORD_KEY)}: {header}"
        )
    return header


def _infer_schema(data_rows: DataFrame, header: list[str]) -> StructType:
    def check_types(position: int) -> Column:
        field = F.nullif(F.get("fields", position), F.lit(""))
        casts = (
            field.try_cast("bigint"),
            field.try_cast("double"),
            F.when(F.lower(field).isin("true", "false"), 1),
        )
        return F.array(
            *[
                (F.count(cast) == F.count(field)) & (F.count(field) > 0)
                for cast in casts
            ],
            F.lit(True),
        )

    complete_rows = data_rows.filter(F.size("fields") == len(header))
    type_matches = (
        collect_single_row(
            complete_rows.agg(
                F.array(*map(check_types, range(len(header)))).alias("fits")
            )
        )["fits"]
        if header
        else []
    )
    schema = StructType()
    for name, matches in zip(header, type_matches):
        schema.add(
            name,
            (LongType(), DoubleType(), BooleanType(), StringType())[
                matches.index(True)
            ],
        )
    return schema
