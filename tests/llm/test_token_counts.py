import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from fitloom.llm import jobs
from fitloom.llm.tables import tokenizer_file
from fitloom.llm.token_counts import (
    count_section_tokens,
    concat_fields,
    lead_and_paragraphs,
)
from fitloom.runtime.bounded import create_local_df
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    reference_token_ids,
    reference_tokenizer,
    collect_sorted_rows,
    read_document_rows,
)

ASSIGNMENT_RULES = {
    "first_character": min,
    "last_character": max,
    "largest_overlap": lambda overlaps: max(overlaps, key=overlaps.get),
}


def reference_token_counts(rows, tokenizer_name, rule):
    tokenizer = reference_tokenizer(tokenizer_name)
    for doc_id, text, sections in rows:
        text, sections = text or "", sections or []
        names = [section["name"] for section in sections]
        ends = [
            min(end, len(text))
            for end in accumulate(
                max(section["length"] or 0, 0) for section in sections
            )
        ]
        if not ends or ends[-1] < len(text):
            names, ends = [*names, None], [*ends, len(text)]
        intervals = list(pairwise([0, *ends]))
        counts = [[0, 0] for _ in intervals]
        for token_start, token_end in tokenizer.encode(
            text, add_special_tokens=False
        ).offsets:
            overlaps = {
                n: size
                for n, (a, b) in enumerate(intervals)
                if (size := min(token_end, b) - max(token_start, a)) > 0
            }
            counts[ASSIGNMENT_RULES[rule](overlaps)][0] += 1
            counts[ASSIGNMENT_RULES[rule](overlaps)][1] += len(overlaps) > 1
        for index, interval in enumerate(intervals):
            yield doc_id, index, names[index], *interval, *counts[index]


@pytest.mark.parametrize("name", [jobs.BYTE_VOCABULARY, jobs.WORD_VOCABULARY])
@pytest.mark.parametrize("rule", ASSIGNMENT_RULES)
def test_edge_cases_match_reference_token_counts(spark, name, rule):
    rng = random.Random(0)
    lengths = [None, -1, 0, 1, 1, 2, 3, 5, 40]
    rows = [
        (*row, [{"name": f"s{n}", "length": rng.choice(lengths)} for n in range(20)])
        for row in edge_case_rows()
    ]
    rows += [
        (20, "no sections", None),
        (21, None, []),
        (22, "unnamed", [{"name": None, "length": 7}]),
    ]
    docs = create_local_df(
        spark,
        rows,
        "doc_id long, text string, counts array<struct<name: string, length: int>>",
    )

    counts_df = count_section_tokens(docs, F.col("counts"), tokenizer_file(name), rule)

    assert collect_sorted_rows(counts_df) == sort_rows(
        reference_token_counts(rows, name, rule)
    )


def test_token_spanning_two_sections_is_counted_once(spark):
    docs = create_local_df(
        spark,
        [(1, "Hello", "world"), (2, None, "a")],
        "doc_id long, title string, body string",
    )
    text, sections = concat_fields(["title", "body"], " ")

    counts_df = count_section_tokens(
        docs, sections, tokenizer_file(jobs.BYTE_VOCABULARY), text=text
    )

    assert collect_sorted_rows(counts_df.filter("doc_id = 1")) == [
        (1, 0, "title", 0, 5, 1, 0),
        (1, 1, None, 5, 6, 0, 0),
        (1, 2, "body", 6, 11, 1, 1),
    ]
    assert collect_sorted_rows(
        counts_df.filter("doc_id = 2"), "section", "n_tokens"
    ) == [(0, 0), (1, 1), (2, 0)]


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_paragraphs_cover_every_row(spark, rows):
    docs = documents(spark, rows, clashing=True)
    counts_df = count_section_tokens(
        docs, lead_and_paragraphs(), tokenizer_file(jobs.BYTE_VOCABULARY)
    )

    assert counts_df.filter("section = 0").count() == len(rows)
    assert not counts_df.filter("name IS NULL AND char_end > char_start").count()


def test_job_section_counts_sum_to_document_token_count(spark, data_dir):
    rows = read_document_rows(spark, data_dir)
    expected_ids = reference_token_ids(
        jobs.BYTE_VOCABULARY, [text for _, text in rows], 0
    )
    totals_df = (
        jobs.section_token_counts(spark, data_dir)
        .groupBy("doc_id")
        .agg(F.sum("n_tokens"))
    )

    assert collect_sorted_rows(totals_df) == sort_rows(
        (doc_id, len(token_ids) - 1)
        for (doc_id, _), token_ids in zip(rows, expected_ids)
    )
