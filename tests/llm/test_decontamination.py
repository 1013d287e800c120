import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm import jobs, statements
from fitloom.llm.decontamination import drop_contaminated, find_contamination
from fitloom.llm.fm_index import ABSENT, PADDING, FMIndex, suffix_array
from fitloom.runtime.bounded import create_local_df
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_rows,
)
from tests.support import assert_same_table, connect, physical_plan

WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
COLUMNS = ("doc_id", "n_words", "n_hit", "contaminated", "item_ids", "clean_text")


def reference_decontaminate(rows, items, ngram_size):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = WORD_PATTERN.findall((text or "").encode().lower())
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), set()
            ).add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        encoded = (text or "").encode()
        words = list(WORD_PATTERN.finditer(encoded.lower()))
        hits, matched_item_ids = set(), set()
        for start in range(len(words)):
            for length in lengths:
                ngram = tuple(word[0] for word in words[start : start + length])
                if ngram in item_ids_by_ngram:
                    hits |= set(range(start, start + len(ngram)))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        end_offsets = {
            i: words[i + 1].start() if i + 1 in hits else words[i].end() for i in hits
        }
        removed = {
            offset for i in hits for offset in range(words[i].start(), end_offsets[i])
        }
        clean_text = (
            bytes(
                byte for offset, byte in enumerate(encoded) if offset not in removed
            ).decode()
            if hits
            else text
        )
        yield doc_id, len(words), len(hits), bool(hits), sorted(
            matched_item_ids
        ), clean_text


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
)
def test_index_locates_every_occurrence(symbols, pattern):
    terminated = [*symbols, 0]
    index = FMIndex(np.array(symbols, int), sample_every=5)
    (first,), (count,) = index.search(
        np.array([[s if s in symbols else ABSENT for s in pattern] + [PADDING]])
    )

    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_overlapping_and_adjacent_hits_merge_into_one_span(spark):
    items = [(10, "one two three four"), (9, "FIVE"), (8, "six seven eight")]
    docs = documents(spark, [(1, "Né one, TWO three-four five; six seven.")])
    result = find_contamination(docs, benchmark(spark, items), 3)

    span = {"first_word": 1, "end_word": 6, "start": 4, "end": 28}
    assert collect_sorted_rows(result) == [
        (1, 8, 5, True, [9, 10], [span], "Né ; six seven.")
    ]


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 500}, {"block_bytes": 3000}])
def test_edge_cases_match_reference(spark, limits):
    rows = edge_case_rows() + [
        (100 + seed, generate_text(seed, 60, vocabulary=4)) for seed in range(20)
    ]
    items = [(seed, generate_text(seed + 50, 9, vocabulary=4)) for seed in range(5)]
    items += [(20, generate_text(7, 80)), (20, generate_text(6, 12)), (21, "世界 🙂")]
    items += [(None, "34"), (22, None), (23, "?!"), (24, "34 x")]

    result = find_contamination(
        documents(spark, rows, clashing=True), benchmark(spark, items), 4, **limits
    )

    assert collect_sorted_rows(result, *COLUMNS) == sort_rows(
        reference_decontaminate(rows, items, 4)
    )


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs = documents(
        spark, [(1, "a b"), (2, "c d"), (3, "a b c d")], partitions=1, clashing=True
    )
    clean_docs = drop_contaminated(docs, benchmark(spark, [(1, "b c"), (2, "d a")]))

    assert collect_sorted_rows(clean_docs) == collect_sorted_rows(
        docs.filter("doc_id < 3")
    )


def test_empty_tables(spark):
    assert not collect_sorted_rows(
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")]))
    )
    empty_benchmark_result = find_contamination(
        documents(spark, [(1, "a")]), benchmark(spark, [])
    )
    assert collect_sorted_rows(empty_benchmark_result) == [
        (1, 1, 0, False, [], [], "a")
    ]


def test_job_matches_sql_without_joining_the_corpus(spark, data_dir):
    result = jobs.benchmark_overlap(spark, data_dir)

    assert_same_table(
        result.toArrow(),
        connect(data_dir).sql(statements.BENCHMARK_OVERLAP).to_arrow_table(),
    )
    assert "Join" not in physical_plan(result)
    assert (
        len(
            re.findall(
                r"\) ArrowEvalPython",
                physical_plan(jobs.benchmark_overlap(spark, data_dir)),
            )
        )
        == 1
    )
