"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from tokenizers import Tokenizer

from fitloom.llm.tables import tokenizer_file

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key row found shard node root run serial digest witness rank spans sections counts host path quality toxic "
    "quality_logit score keep kept piece length offset ids bytes part speaker text_sha256 _key _salt"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu xa ye zo".split()

    def sample_word() -> str:
        word_id = rng.randrange(vocabulary)
        return "".join(syllables[word_id // 18**position % 18] for position in range(3))

    return "".join(
        sample_word() + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
        for _ in range(num_words)
    ).strip()


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank, very long and non-ASCII texts, null and negative ids, and duplicates."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, generate_text(4, 40_000)),
        (5, "Ünïcödé 世界 🙂 naïve  Straße　\n İstanbul\x00 é " * 8),
        (6, generate_text(6, 80)),
        (6, generate_text(6, 80)),
        (7, generate_text(7, 80)),
        (7, generate_text(8, 80)),
        (None, generate_text(9, 80)),
        (None, None),
        (-8, generate_text(7, 80)),
        (2**62, "x" * 3000),
        (9, "12 34 ?!"),
    ]


def documents(spark, rows, partitions: int = 3, clashing: bool = False):
    """Create a documents DataFrame from (doc_id, text) pairs."""
    texts = [text for _, text in rows]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(
            [(None, "en", "de")[len(text or "") % 3] for text in texts], pa.string()
        ),
        "source": pa.array(
            [(None, "a")[len(text or "") % 2] for text in texts], pa.string()
        ),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    if clashing:
        columns |= {
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in [*CONFLICTING_COLUMNS, "odd.name"]
        }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    table = df.select(*columns).toArrow() if columns else df.toArrow()
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def read_document_rows(spark, data_dir: str) -> list[tuple]:
    return collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )


def reference_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, texts, end_id: int) -> list[list[int]]:
    encodings = reference_tokenizer(name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]
