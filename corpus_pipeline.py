"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, decontamination and packing.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the `labels` and
`benchmark` tables. All stages but the last filter rows and preserve every input column, regardless of its name.
Long texts are never truncated; the final stage splits them into chunks. Empty input produces empty output.

Usage: `python corpus_pipeline.py DATA_DIR OUTPUT_DIR`.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from fitloom.__main__ import main
from fitloom.llm.decontamination import drop_contaminated
from fitloom.llm.exact_dedup import drop_exact_duplicates
from fitloom.llm.jobs import (
    BYTE_VOCABULARY,
    PACKED_END_ID,
    SEQUENCE_TOKENS,
    document_site,
)
from fitloom.llm.near_dedup import drop_near_duplicates
from fitloom.llm.packing import assemble_sequences, assign_sequences, split_into_pieces
from fitloom.llm.quality import fit_quality_model
from fitloom.llm.tables import read_corpus_table, tokenizer_file
from fitloom.runtime.storage import materialize, release


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality, toxic, null and blank documents with the quality classifier. Does not deduplicate."""
    model = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return model.drop_rejected(docs, *document_site())


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id (nulls last). Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop entire documents that contain a benchmark phrase, since the surrounding text often leaks the answer."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 16-bit token `ids` with their `doc_ids`. Null text is treated as empty."""
    chunks = split_into_pieces(
        docs,
        tokenizer_file(BYTE_VOCABULARY),
        SEQUENCE_TOKENS,
        PACKED_END_ID,
        id_bytes=2,
    )
    return assemble_sequences(assign_sequences(chunks, SEQUENCE_TOKENS))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("minhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs


if __name__ == "__main__":
    main(["pipeline", *sys.argv[1:]], {"pipeline": run})
