import numpy as np
import pytest

import corpus_pipeline
from fitloom.llm import jobs
from fitloom.llm.tables import read_corpus_table
from fitloom.runtime.storage import materialize
from tests.llm.corpus import (
    documents,
    replace_words,
    edge_case_rows,
    reference_token_ids,
    collect_sorted_rows,
    read_document_rows,
)
from tests.support import read_frame


def test_each_stage_drops_its_injected_documents(spark, data_dir):
    labelled = read_frame(data_dir, "documents").merge(read_frame(data_dir, "labels"))
    clean_texts = (
        labelled.query("quality == 1 and toxic == 0 and n_chars > 3000")
        .drop_duplicates("text")
        .text.tolist()
    )
    new_texts = [" ".join(reversed(text.split(" "))) for text in clean_texts[:4]]
    # Synthetic low-quality, toxic, duplicate and contaminated texts, keyed by the stage that should drop them.
    injected_by_stage = {
        "quality_classifier": [
            (-1, new_texts[0].replace(" ", "$$$ ")),
            (-2, f"{new_texts[1]} idiot moron scum stupid loser"),
        ],
        "exact_dedup": [(-3, new_texts[2])],
        "minhash_near_dedup": [(-4, replace_words(new_texts[2], 2, 0))],
        "benchmark_decontamination": [
            (-5, f"{new_texts[3]} {read_frame(data_dir, 'benchmark').text[0]}")
        ],
    }
    remaining_rows = [
        (-6, new_texts[2]),
        *[row for rows in injected_by_stage.values() for row in rows],
    ]
    docs = read_corpus_table(spark, data_dir, "documents").union(
        documents(spark, remaining_rows)
    )

    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered = materialize(stage(spark, docs, data_dir))
        remaining_rows = [
            row for row in remaining_rows if row not in injected_by_stage[name]
        ]
        assert filtered.dtypes == docs.dtypes
        assert set(
            collect_sorted_rows(filtered.filter("doc_id < 0"), "doc_id", "text")
        ) == set(remaining_rows)
        assert filtered.count() > 0.7 * docs.count()
        docs = filtered


def test_packed_sequences_contain_all_tokens_of_retained_documents(spark, small_dir):
    chunks_by_doc = {}
    for (
        _,
        num_tokens,
        token_bytes,
        doc_ids,
        chunk_indices,
        offsets,
    ) in collect_sorted_rows(corpus_pipeline.run(spark, small_dir)):
        assert num_tokens == len(token_bytes) // 2 <= 1024
        for doc_id, index, chunk in zip(
            doc_ids,
            chunk_indices,
            np.split(np.frombuffer(token_bytes, "<u2"), offsets[1:]),
        ):
            chunks_by_doc.setdefault(doc_id, {})[index] = chunk.tolist()
    texts = dict(read_document_rows(spark, small_dir))
    reassembled = [
        [token for index in sorted(chunks) for token in chunks[index]]
        for chunks in chunks_by_doc.values()
    ]

    assert (
        len(texts) / 2
        < len(chunks_by_doc)
        == len({texts[doc_id] for doc_id in chunks_by_doc})
    )
    assert reassembled == reference_token_ids(
        jobs.BYTE_VOCABULARY,
        [texts[doc_id] for doc_id in chunks_by_doc],
        jobs.PACKED_END_ID,
    )


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_every_stage_handles_edge_cases_and_empty_input(spark, small_dir, name, stage):
    docs = documents(spark, edge_case_rows(), clashing=True)
    result = collect_sorted_rows(materialize(stage(spark, docs, small_dir)))

    assert result
    assert name == "best_fit_packing" or set(result) <= set(collect_sorted_rows(docs))
    assert not collect_sorted_rows(
        materialize(stage(spark, documents(spark, []), small_dir))
    )
