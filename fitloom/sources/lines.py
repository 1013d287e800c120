"""Strict parsers for text stored as a table of `(file_id, line_no, line)`.

Malformed input is never repaired or silently dropped: every line that is not explicitly skipped is
either parsed into a record or rejected with a reason.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.operators.ranking import with_running_totals
from fitloom.runtime.storage import exists, materialize
from fitloom.sources.tables import normalize_column_name, read_table

# Lines are numbered in blocks of this size so that a very large file is not processed by a single task.
LINES_PER_BLOCK = 65536

_WHITE_SPACE = " \t\r"
_NUMBER_PATTERNS = {"int": r"[0-9]{1,9}", "double": r"[0-9]+(\.[0-9]+)?"}


class ParseResult(NamedTuple):
    """Typed records, and rejected lines as `(file_id, line_no, line, reason)`."""

    records: DataFrame
    rejects: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with per-file line numbers, even when a file is split across tasks.

    `file_id` is the file path. Line feed is the only line separator.
    """
    raw_lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )
    numbered = with_running_totals(
        materialize(raw_lines),
        [F.col("serial")],
        {"line_no": F.lit(1)},
        ["file_id"],
        F.col("split_start"),
    )
    return numbered.select("file_id", "line_no", "line")


def read_line_source(
    spark: SparkSession, data_dir: str, table: str, folder: str
) -> DataFrame:
    """Read a table of numbered lines, falling back to text files in `folder` if the Parquet table is missing."""
    if not exists(spark, f"{data_dir}/{table}.parquet") and exists(
        spark, f"{data_dir}/{folder}"
    ):
        return read_lines(spark, f"{data_dir}/{folder}")
    return read_table(spark, data_dir, table)


def parse_numeric_csv(lines: DataFrame, schema: StructType) -> ParseResult:
    """Parse unquoted CSV of unsigned numbers, skipping the header (line 1) and blank lines.

    `schema` declares int and double fields by header name; output column names are normalized.
    """
    tokenized = _filter_data_lines(lines, skip=1).withColumn(
        "fields", F.split("line", ",")
    )
    padding = f"[{_WHITE_SPACE}]*"
    field_patterns, typed_cols = [], []
    reason = F.when(F.size("fields") != len(schema), "wrong_field_count")
    for position, field in enumerate(schema):
        text = F.get("fields", position)
        name = normalize_column_name(field.name)
        field_patterns.append(
            padding + _NUMBER_PATTERNS[field.dataType.simpleString()] + padding
        )
        typed_cols.append(_strip_whitespace(text).try_cast(field.dataType).alias(name))
        reason = reason.when(~_matches_pattern(text, field_patterns[-1]), f"bad_{name}")
    is_valid = _matches_pattern(F.col("line"), ",".join(field_patterns))
    return ParseResult(
        tokenized.filter(is_valid).select("file_id", "line_no", *typed_cols),
        tokenized.filter(~is_valid).select(
            "file_id", "line_no", "line", reason.alias("reason")
        ),
    )


def parse_wrapped_records(
    lines: DataFrame, preamble_lines: int, tokens_per_line: Sequence[int]
) -> ParseResult:
    """Parse multiline numeric records into `(file_id, record_no, numbers)`.

    The preamble and blank lines are skipped, and the rest are grouped into records of `len(tokens_per_line)`
    lines. A malformed record keeps its record number, so later records are not renumbered.
    """
    lines_per_record = len(tokens_per_line)
    line_no = F.col("line_no")
    numbered = with_running_totals(
        _filter_data_lines(lines, preamble_lines),
        [line_no],
        {"ordinal": F.lit(1)},
        ["file_id"],
        F.floor(line_no / LINES_PER_BLOCK),
    )
    grouped = numbered.groupBy(
        "file_id",
        F.ceil(F.col("ordinal") / lines_per_record).cast("int").alias("record_no"),
    ).agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
    tokens = F.transform(
        "lines.line",
        lambda line: F.split(_strip_whitespace(line), f"[{_WHITE_SPACE}]+"),
    )
    token_counts = F.transform("tokens", lambda line_tokens: F.size(line_tokens))
    all_numeric = F.forall(
        F.flatten("tokens"),
        lambda token: _matches_pattern(token, "-?" + _NUMBER_PATTERNS["double"]),
    )
    reason = (
        F.when(F.size("lines") < lines_per_record, "incomplete_record")
        .when(token_counts != F.lit(list(tokens_per_line)), "wrong_token_count")
        .when(~all_numeric, "not_a_number")
    )
    is_valid = F.col("reason").isNull()
    validated = grouped.withColumn("tokens", tokens).withColumn("reason", reason)
    parsed = materialize(
        validated.select(
            "file_id",
            "record_no",
            "reason",
            F.when(is_valid, F.flatten("tokens").cast("array<double>")).alias(
                "numbers"
            ),
            F.when(~is_valid, F.col("lines")).alias("lines"),
        )
    )
    return ParseResult(
        parsed.filter(is_valid).select("file_id", "record_no", "numbers"),
        parsed.filter(~is_valid).select("file_id", F.inline("lines"), "reason"),
    )


def _filter_data_lines(lines: DataFrame, skip: int) -> DataFrame:
    return lines.filter(
        (F.col("line_no") > skip) & (_strip_whitespace(F.col("line")) != "")
    )


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^{pattern}\z")


def _strip_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(_WHITE_SPACE))
