"""Read the corpus tables and locate the tokenizer vocabulary files used by the jobs."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitloom.sources.tables import conform_to_schema

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` (a file or directory) and conform it to the declared schema."""
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet"),
        StructType.fromDDL(SCHEMAS[name]),
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(directory, name)
