"""Batch and streaming readers for input tables stored as Parquet or as CSV with a header."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from fitloom.functions.columns import column
from fitloom.operators.projection import require_columns
from fitloom.runtime.storage import exists
from fitloom.sources.schemas import table_schema


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` with its declared schema, falling back to `<name>.csv`. Each may be a file or directory."""
    base_path = f"{data_dir}/{name}"
    schema = table_schema(name)
    if not exists(spark, f"{base_path}.parquet") and exists(spark, f"{base_path}.csv"):
        return read_csv(spark, f"{base_path}.csv", schema)
    return conform_to_schema(spark.read.parquet(f"{base_path}.parquet"), schema)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read `<name>.parquet` as a file stream with the table's declared schema."""
    reader = spark.readStream.schema(table_schema(name)).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # The file stream source rejects a plain path to a single file, but accepts a glob matching a file or directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ","
) -> DataFrame:
    """Read CSV files with a header. Without a schema, types are inferred at the cost of an extra scan.

    With a schema, columns are matched by name. Missing columns, mismatched headers and values of the
    wrong type raise errors. An empty field is null, quoted or not. For files with line
    breaks inside quotes, use `quoted_csv.read_quoted_csv`.
    """
    options = {
        "header": True,
        "sep": sep,
        "escape": '"',
        "timeZone": "UTC",
        "enforceSchema": False,
    }
    if schema is None:
        return spark.read.options(**options, inferSchema=True).csv(path)
    untyped = spark.read.options(**options).csv(path)
    read_schema = StructType(
        [schema[f.name] if f.name in schema.names else f for f in untyped.schema]
    )
    return conform_to_schema(
        spark.read.options(**options, mode="FAILFAST").schema(read_schema).csv(path),
        schema,
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`. Timestamps without a time zone are treated as UTC."""
    require_columns(df, schema.names)
    typed_cols = []
    for field in schema:
        value = column(field.name)
        source_type = df.schema[field.name].dataType
        if isinstance(source_type, TimestampNTZType) and isinstance(
            field.dataType, TimestampType
        ):
            value = F.concat(value.cast("string"), F.lit("Z"))
        typed_cols.append(
            value
            if source_type == field.dataType
            else value.cast(field.dataType).alias(field.name)
        )
    return df.select(typed_cols)


def normalize_column_name(header: str) -> str:
    """Normalize a header to a lowercase column name with underscores: `Serial No.` becomes `serial_no`."""
    return re.sub(r"\W+", "_", header).strip("_").lower()
