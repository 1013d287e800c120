"""Predefined jobs that each apply one operator, with production settings, to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.chat import render_perspectives
from fitloom.llm.conversation_repair import repair_conversations
from fitloom.llm.decontamination import find_contamination
from fitloom.llm.exact_dedup import find_exact_duplicates
from fitloom.llm.language import LanguageIdentifier
from fitloom.llm.licenses import scan_licenses
from fitloom.llm.near_dedup import find_near_duplicates
from fitloom.llm.packing import assign_sequences, split_into_pieces
from fitloom.llm.quality import fit_quality_model
from fitloom.llm.repeated_passages import remove_repeated_passages
from fitloom.llm.spelling import group_spelling_variants, extract_letter_runs
from fitloom.llm.tables import read_corpus_table, tokenizer_file
from fitloom.llm.token_counts import count_section_tokens, lead_and_paragraphs
from fitloom.llm.token_files import read_token_files, write_token_files
from fitloom.runtime.batches import repartition_if_small
from fitloom.sources.outputs import JobOutput

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 1024
PACKED_END_ID = 2
STORED_END_ID = 1
MIN_VARIANT_LENGTH = 6

# Templates whose matches are counted separately in the license report.
BASE_TEMPLATES = ("mit-notice", "apache-2-notice", "cc-by-nc-notice")

# Two-letter codes of the most common web languages, grouped by language family.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}


def document_site() -> tuple[Column, Column]:
    """Return the host and path columns. Documents have no URL, so `source` is the host and `lang` is the path."""
    return F.col("source"), F.col("lang")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and toxicity from its text and site, using a model trained on `labels`."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(documents, read_corpus_table(spark, data_dir, "labels"))
    return model.assess(documents, *document_site())


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by ten-word `benchmark` phrases and the matching benchmark items."""
    documents = repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    contamination_df = find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the one with the largest id in each group as kept."""
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), keep="largest"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the documents and holding out the rest."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(
        1
    )
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    family_by_lang = {
        lang: family for family, langs in LANGUAGE_FAMILIES.items() for lang in langs
    }
    model = LanguageIdentifier(family_of=family_by_lang).fit(
        documents.filter(~F.col("held_out"))
    )
    return model.transform(repartition_if_small(documents)).select(
        "doc_id", "held_out", "lang_pred", "score", "family"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a weighted similarity threshold of 0.8 over five-word shingles."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 1,024-token sequences, with a checksum of each chunk's token ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chunks = split_into_pieces(
        documents,
        tokenizer_file(BYTE_VOCABULARY, tokenizer_dir),
        SEQUENCE_TOKENS,
        PACKED_END_ID,
    )
    return assign_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to compressed token files, then read them back and return a checksum per document."""
    output_path = JobOutput(spark, output_dir).path("token_files")
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        documents,
        output_path,
        tokenizer_file(WORD_VOCABULARY, tokenizer_dir),
        STORED_END_ID,
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def section_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's first sentence and in each of its paragraphs."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return count_section_tokens(
        documents, lead_and_paragraphs(), tokenizer_file(BYTE_VOCABULARY, tokenizer_dir)
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of at least 100 bytes, keeping the first occurrence, and report removals per document."""
    cleaned_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return cleaned_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once for each participant as the assistant, with the matching loss mask."""
    return render_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def conversation_repairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write conversations with alternating roles and no blank or duplicate messages, and report the edits."""
    repair = repair_conversations(read_corpus_table(spark, data_dir, "conversations"))
    JobOutput(spark, output_dir).table("conversations", repair.messages())
    return repair.report()


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each recurring word of at least six letters to a much more frequent spelling at edit distance 1."""
    words = extract_letter_runs(
        repartition_if_small(read_corpus_table(spark, data_dir, "documents")),
        MIN_VARIANT_LENGTH,
    )
    return group_spelling_variants(words, MIN_VARIANT_LENGTH)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions, and report the positions of the three most common notices."""
    scanned_df = scan_licenses(
        repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    )
    base_notices = F.filter(
        "notices", lambda notice: notice.template.isin(*BASE_TEMPLATES)
    )
    return scanned_df.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
