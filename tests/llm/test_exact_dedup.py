import hashlib
import re

import pytest
from pyspark.sql import functions as F

from fitloom.llm import jobs, statements
from fitloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import documents, sort_rows, edge_case_rows, collect_sorted_rows
from tests.support import assert_same_table, connect, physical_plan

ROWS = edge_case_rows() + [
    (100 + i, "hot" if i % 3 == 0 else f"text {i % 40}") for i in range(300)
]


def reference_deduplicate(rows, choose):
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        for position, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), position == ids.index(
                keep_id
            ), hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
@pytest.mark.parametrize("partitions, fan_in", [(1, 2), (7, 2), (10, 3)])
def test_edge_cases_match_reference(spark, keep, choose, partitions, fan_in):
    result = find_exact_duplicates(
        documents(spark, ROWS, partitions, clashing=True), keep, fan_in
    )

    assert collect_sorted_rows(result) == sort_rows(reference_deduplicate(ROWS, choose))


@pytest.mark.parametrize("verify", ["sha256", "text"])
def test_hash_collisions_are_not_treated_as_duplicates(spark, verify):
    result = find_exact_duplicates(
        documents(spark, ROWS, 5), fan_in=2, verify=verify, digest=F.lit(7)
    )

    assert collect_sorted_rows(result) == sort_rows(reference_deduplicate(ROWS, min))


def test_run_merge_uses_sort_aggregate_with_logarithmic_shuffle_count(spark):
    plan = physical_plan(find_exact_duplicates(documents(spark, ROWS, 7), fan_in=2))

    assert len(re.findall(r"hashpartitioning\(_groupingexpression", plan)) == 3
    assert "SortAggregate" in plan
    assert not re.search("Python|Arrow|Pandas", plan)


def test_drop_duplicates_keeps_one_unmodified_row_per_text(spark):
    docs = documents(spark, ROWS, clashing=True)
    deduplicated = drop_exact_duplicates(docs)

    assert deduplicated.dtypes == docs.dtypes
    assert set(collect_sorted_rows(deduplicated)) <= set(collect_sorted_rows(docs))
    assert collect_sorted_rows(deduplicated, "doc_id") == sort_rows(
        (row[0],) for row in reference_deduplicate(ROWS, min) if row[3]
    )


def test_empty_table(spark):
    assert not collect_sorted_rows(find_exact_duplicates(documents(spark, [])))


def test_job_matches_sql(spark, data_dir):
    expected = connect(data_dir).sql(statements.EXACT_DUPLICATES).to_arrow_table()

    assert_same_table(jobs.exact_copies(spark, data_dir).toArrow(), expected)
