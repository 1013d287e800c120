import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from fitloom.llm import jobs, token_files
from fitloom.llm.frame_blocks import decode_blocks, encode_blocks
from fitloom.llm.ragged import sizes_to_bounds
from fitloom.llm.tables import tokenizer_file
from fitloom.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    reference_token_ids,
    generate_text,
    collect_sorted_rows,
    read_document_rows,
)


def write(docs, output_dir, **options):
    return write_token_files(
        docs, output_dir, tokenizer_file(jobs.WORD_VOCABULARY), 1, **options
    )


@settings(deadline=None)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.sampled_from([0, 50, 90, 100]),
    st.integers(0),
)
def test_blocks_round_trip(count, typical_bits, outlier_bits, percentile, seed):
    rng = np.random.default_rng(seed)
    bit_widths = np.where(rng.random(count) < 0.05, outlier_bits, typical_bits) // (
        1 + np.arange(count) // 128 % 3
    )
    values = (rng.integers(0, 1 << bit_widths) + rng.integers(2**32)).astype(np.uint32)

    data, sizes = encode_blocks(values, percentile)

    assert (
        decode_blocks(data, sizes_to_bounds(sizes)[:-1])[:count].tolist()
        == values.tolist()
    )


def test_outlier_is_patched_without_increasing_block_bit_width():
    values = np.array([1000, 1001] * 64, np.uint32)
    values[5] = 1000 + 0x2469

    data, _ = encode_blocks(values)

    assert data.tobytes() == (1000).to_bytes(4, "little") + bytes(
        [1, 1, 2]
    ) + b"\xaa" * 16 + bytes([5, 0x34, 0x12])


def test_edge_case_rows_round_trip_in_id_order(spark, tmp_path):
    rows = edge_case_rows() + [(100 + n, generate_text(n, 30)) for n in range(50)]
    output_dir = str(tmp_path / "with space")
    manifest = write(documents(spark, rows, clashing=True), output_dir, file_tokens=500)

    stored = read_token_files(spark, output_dir).toArrow().sort_by("start").to_pydict()

    expected = reference_token_ids(jobs.WORD_VOCABULARY, [text for _, text in rows], 1)
    actual = zip(
        stored["doc_id"], [np.frombuffer(ids, "<u4").tolist() for ids in stored["ids"]]
    )
    assert sort_rows(actual) == sort_rows(zip([doc_id for doc_id, _ in rows], expected))
    assert stored["doc_id"] == [None, None, *sorted(stored["doc_id"][2:])]
    assert stored["start"] == sizes_to_bounds(stored["n_tokens"])[:-1].tolist()
    all_token_ids = np.frombuffer(b"".join(stored["ids"]), "<u4")
    for name, file_offset, size in collect_sorted_rows(
        manifest, "file", "start", "n_tokens"
    ):
        token_file = TokenFile(pa.OSFile(f"{output_dir}/{name}"))
        for start, end in [
            (0, 0),
            (size // 3, size // 2),
            (size - 1, size),
            (size, size),
        ]:
            assert (
                token_file.read(start, end).tolist()
                == all_token_ids[file_offset + start : file_offset + end].tolist()
            )


def test_reader_ignores_files_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    docs = documents(spark, [(n, generate_text(n, 30)) for n in range(40)])
    original_write_file = token_files._write_file

    def write_and_fail_first_attempt(*args):
        counts = original_write_file(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test")
        return counts

    write(docs, f"{tmp_path}/unbroken")
    monkeypatch.setattr(token_files, "_write_file", write_and_fail_first_attempt)
    manifest = write(docs, f"{tmp_path}/retried")

    assert len(list(tmp_path.glob("retried/tokens/*"))) == 2 * manifest.count()
    baseline_rows, retried_rows = (
        collect_sorted_rows(read_token_files(spark, f"{tmp_path}/{name}"))
        for name in ("unbroken", "retried")
    )
    assert retried_rows == baseline_rows


def test_empty_table_existing_dataset_and_truncated_file(spark, out):
    assert not collect_sorted_rows(write(documents(spark, []), out))
    assert not collect_sorted_rows(read_token_files(spark, out))
    with pytest.raises(FileExistsError, match="already exists"):
        write(documents(spark, [(1, "a")]), out)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(b"half a file"))


def test_job_output_matches_reference_tokenizer(spark, data_dir):
    rows = sorted(read_document_rows(spark, data_dir))
    expected_ids = reference_token_ids(
        jobs.WORD_VOCABULARY, [text for _, text in rows], 1
    )
    offsets = sizes_to_bounds([len(token_ids) for token_ids in expected_ids]).tolist()

    assert collect_sorted_rows(jobs.token_export(spark, data_dir)) == sort_rows(
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for (doc_id, _), start, token_ids in zip(rows, offsets, expected_ids)
    )
