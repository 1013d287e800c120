"""Store a corpus as binary files of token ids in `doc_id` order, block-compressed to allow random access.

A dataset is a folder with data files under `tokens/` and a Parquet table, `manifest`, that lists each file and its
starting token offset in the corpus. Every task attempt writes its own files, and the manifest lists only those from
attempts that Spark commits, so readers never see partial output from a lost executor. The file layout is, all
little-endian:

    blocks         the token ids, encoded as described in `frame_blocks`
    block starts   an 8-byte offset per block, plus the end offset of the last block
    documents      per document: its id (8 bytes), a null-id flag (1) and its end token offset (8)
    footer         the block and document counts (8 bytes each) and the magic bytes `PFORTOK1`
"""

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.frame_blocks import BLOCK_VALUES, decode_blocks, encode_blocks
from fitloom.llm.ragged import binary_column, sizes_to_bounds, run_start_mask
from fitloom.llm.texts import Texts
from fitloom.llm.tokenization import (
    ENCODE_BYTES,
    Tokens,
    sanitize_utf8,
    broadcast_encoder,
)
from fitloom.operators.ranking import with_running_totals
from fitloom.runtime.storage import (
    arrow_uri,
    exists,
    materialize,
    release,
    unique_name,
    write_table,
)

FILE_TOKENS = 64 << 20

_MAGIC = b"PFORTOK1"
_FOOTER_FORMAT = "<qq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("end", "<i8")])
_READ_TOKENS = 1 << 20
_PARTS_PER_BLOCK = 1024


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    percentile: float = 90,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Write each document's token ids followed by `eos_id`, in ascending `doc_id` order, and return the manifest.

    Each block is packed at the bit width that fits `percentile` percent of its ids. Files roll over soon after reaching
    `file_tokens` tokens and never split a document. The folder may be on any filesystem that both Spark and PyArrow can
    open, and must not already contain a dataset.

    A null or empty text is written as `eos_id` alone. Null ids sort first. Rows with duplicate ids are all written,
    ordered by text hash. Long texts are not truncated. Other columns are ignored regardless of name. Empty input
    produces an empty manifest.
    """
    spark = documents.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"A dataset already exists in {folder}")
    get_encoder = broadcast_encoder(spark, tokenizer_file)
    uri = arrow_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (batch["doc_id"][rows], get_encoder().encode(texts).ended_by(eos_id))
            for batch in batches
            for rows, texts in Texts.of(batch["text"]).slices(ENCODE_BYTES)
        )
        partition_id = TaskContext.get().partitionId()
        filesystem, root = fs.FileSystem.from_uri(uri)
        for file_number, first_batch in enumerate(encoded):
            name = f"tokens/{unique_name(f'{partition_id:06d}-{file_number:04d}')}.pfor"
            filesystem.create_dir(f"{root}/tokens")
            with filesystem.open_output_stream(f"{root}/{name}") as file:
                counts = _write_file(
                    file, chain([first_batch], encoded), percentile, file_tokens
                )
            yield pa.RecordBatch.from_pylist(
                [{"part": partition_id, "number": file_number, "file": name, **counts}]
            )

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    texts = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange(
        *sort_keys
    )
    df = texts.sortWithinPartitions(*sort_keys).select(
        "doc_id", sanitize_utf8().alias("text")
    )
    files_df = materialize(
        df.mapInArrow(
            write_partition,
            "part long, number long, file string, n_documents long, n_tokens long, n_bytes long",
        )
    )
    totals_df = with_running_totals(
        files_df,
        [F.col("part"), F.col("number")],
        {"end": F.col("n_tokens")},
        block=F.floor(F.col("part") / _PARTS_PER_BLOCK),
    )
    start = (F.col("end") - F.col("n_tokens")).alias("start")
    manifest = write_table(
        totals_df.select("file", start, "n_documents", "n_tokens", "n_bytes"),
        f"{folder}/manifest",
    )
    release(files_df)
    return manifest


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, corpus offset `start`, `n_tokens` and 32-bit little-endian `ids`."""
    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    uri = arrow_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{root}/{entry['file']}") as file:
                yield from TokenFile(file).documents(entry["start"])

    files_df = manifest.repartition(max(1, manifest.count()))
    return files_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for one open token file, for use in Spark tasks and training data loaders."""

    def __init__(self, file: pa.NativeFile):
        index_end = file.size() - _FOOTER_BYTES
        footer = file.read_at(_FOOTER_BYTES, max(index_end, 0))
        if index_end < 0 or not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file")
        n_blocks, n_documents, _ = struct.unpack(_FOOTER_FORMAT, footer)
        index_bytes = 8 * (n_blocks + 1) + _DOCUMENT_DTYPE.itemsize * n_documents
        index = file.read_at(index_bytes, index_end - index_bytes)
        self._file = file
        self._block_starts = np.frombuffer(index, "<i8", n_blocks + 1)
        entries = np.frombuffer(
            index, _DOCUMENT_DTYPE, offset=self._block_starts.nbytes
        )
        self.doc_ids = pa.array(
            entries["doc_id"].copy(), mask=entries["unnamed"].copy()
        )
        self.bounds = np.append(0, entries["end"])

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the file's token ids in `[start, end)`, fetching only the blocks that contain them."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(
                f"The file has {self.bounds[-1]} tokens, not {start} to {end}"
            )
        first_block, offset = divmod(start, BLOCK_VALUES)
        starts = self._block_starts[first_block : -(-end // BLOCK_VALUES) + 1]
        data = np.frombuffer(
            self._file.read_at(starts[-1] - starts[0], starts[0]), np.uint8
        )
        return decode_blocks(data, starts[:-1] - starts[0])[
            offset : offset + end - start
        ]

    def documents(self, corpus_offset: int) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches of about a million tokens."""
        batch_starts = np.flatnonzero(run_start_mask(self.bounds[:-1] // _READ_TOKENS))
        for start, end in zip(batch_starts, [*batch_starts[1:], len(self.doc_ids)]):
            bounds = self.bounds[start : end + 1]
            ids = self.read(bounds[0], bounds[-1]).astype("<u4", copy=False)
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[start:end],
                    "start": corpus_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": binary_column(ids, bounds - bounds[0]),
                }
            )


def _write_file(
    file: pa.NativeFile,
    encoded: Iterator[tuple[pa.Array, Tokens]],
    percentile: float,
    file_tokens: int,
) -> dict[str, int]:
    """Write documents until the file is full or the input is exhausted. Return document, token and byte counts."""
    block_sizes, entries, n_tokens = [], [], 0
    pending = np.empty(0, np.uint32)

    def write_blocks(ids: np.ndarray) -> None:
        data, sizes = encode_blocks(ids, percentile)
        file.write(data)
        block_sizes.append(sizes)

    for doc_ids, tokens in encoded:
        fields = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(False),
            n_tokens + tokens.bounds[1:],
        ]
        entries.append(np.rec.fromarrays(fields, _DOCUMENT_DTYPE))
        n_tokens += len(tokens.ids)
        ids = np.append(pending, tokens.ids)
        full_blocks, pending = np.split(ids, [len(ids) - len(ids) % BLOCK_VALUES])
        write_blocks(full_blocks)
        if n_tokens >= file_tokens:
            break
    write_blocks(pending)
    block_starts = sizes_to_bounds(np.concatenate(block_sizes)).astype("<i8")
    documents = np.concatenate(entries)
    file.write(block_starts.tobytes() + documents.tobytes())
    file.write(
        struct.pack(_FOOTER_FORMAT, len(block_starts) - 1, len(documents), _MAGIC)
    )
    return {"n_documents": len(documents), "n_tokens": n_tokens, "n_bytes": file.tell()}
