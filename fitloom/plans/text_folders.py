"""Text file ingestion jobs: admissions and housing data with line count reconciliation, and CSV documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fitloom.plans.admissions import ingest_applicants
from fitloom.plans.catalog import job
from fitloom.plans.housing import TOKENS_PER_LINE, ingest_districts
from fitloom.runtime.concurrency import run_concurrently
from fitloom.runtime.storage import materialize, release, scratch_scope
from fitloom.sources.lines import ParseResult, read_lines
from fitloom.sources.outputs import JobOutput
from fitloom.sources.quoted_csv import read_quoted_csv

DOCUMENT_SCHEMA = StructType(
    [StructField("doc_id", LongType())]
    + [StructField(name, StringType()) for name in ("text", "lang", "source")]
    + [StructField("n_chars", LongType())]
)


@job
def text_folder_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write records and rejects from the text files in `admissions/` and `housing/`, and return a per-file summary.

    `file_id` is the file path. Empty files are omitted.
    """
    output = JobOutput(spark, output_dir)

    def ingest_source(source: str) -> DataFrame:
        lines = materialize(read_lines(spark, f"{data_dir}/{source}"))
        if source == "admissions":
            parsed = ingest_applicants(lines, output.section(source))
            summary = _reconcile_line_counts(
                lines, parsed, [F.col(name) for name in parsed.records.columns[2:]], 1
            )
        else:
            fields = [
                *(F.col("features")[i] for i in range(sum(TOKENS_PER_LINE) - 1)),
                F.col("price"),
            ]
            summary = _reconcile_line_counts(
                lines,
                ingest_districts(lines, output.section(source)),
                fields,
                len(TOKENS_PER_LINE),
            )
        return summary.select(F.lit(source).alias("source"), "*")

    return DataFrame.union(
        *run_concurrently(spark, ingest_source, ("admissions", "housing"))
    )


@job
def multiline_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV files in `documents/`, whose quoted fields may contain commas, quotes and line breaks.

    Each record includes its file path (`file_id`) and starting line number (`first_line`). Malformed input, such as
    an unterminated quote, is written to `rejects` with its file and line.
    """
    output = JobOutput(spark, output_dir)
    with scratch_scope() as scratch_tables:
        parsed = read_quoted_csv(spark, f"{data_dir}/documents", DOCUMENT_SCHEMA)
    output.table("rejects", parsed.rejects)
    documents = output.table("documents", parsed.records)
    release(*scratch_tables)
    return documents


def _reconcile_line_counts(
    lines: DataFrame, parsed: ParseResult, fields: list[Column], lines_per_record: int
) -> DataFrame:
    line_counts = lines.groupBy("file_id").agg(F.count("*").alias("n_lines"))
    reject_stats = parsed.rejects.groupBy("file_id").agg(
        F.count("*").alias("n_rejected"),
        F.min("line_no").alias("first_rejected"),
        F.max("line_no").alias("last_rejected"),
    )
    sums = F.array(*[F.sum(field.cast("double")) for field in fields])
    record_stats = parsed.records.groupBy("file_id").agg(
        F.count("*").alias("n_records"), sums.alias("value_sums")
    )
    file_stats = line_counts.join(reject_stats, "file_id", "left").join(
        record_stats, "file_id", "left"
    )
    return file_stats.fillna(0, ["n_rejected", "n_records"]).select(
        "file_id",
        "n_lines",
        (
            F.col("n_lines")
            - F.col("n_rejected")
            - lines_per_record * F.col("n_records")
        ).alias("n_skipped"),
        "n_rejected",
        "n_records",
        "first_rejected",
        "last_rejected",
        F.coalesce("value_sums", F.lit([0.0] * len(fields))).alias("value_sums"),
    )
