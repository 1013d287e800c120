import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from fitloom.llm import jobs
from fitloom.llm.components import connected_components
from fitloom.llm.near_dedup import (
    MinHashSearch,
    drop_near_duplicates,
    find_near_duplicates,
)
from fitloom.llm.weighted_minhash import minhash_signature
from fitloom.runtime.bounded import create_local_df
from tests.llm.corpus import (
    documents,
    replace_words,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_rows,
    read_document_rows,
)

COLUMNS = ("doc_id", "class_id", "class_size")


def brute_force_near_dedup(rows, threshold=0.8):
    shingle_counts = {}
    for _, text in rows:
        words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        shingle_counts[text or ""] = Counter(
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, 1) if words else 0)
        )
    doc_freqs = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: math.log((len(shingle_counts) + 1) ** 2 / count)
        for shingle, count in doc_freqs.items()
    }
    weights = {
        text: {s: (1 + math.log(n)) * idf[s] for s, n in counts.items()}
        for text, counts in shingle_counts.items()
    }
    totals = {
        text: sum(shingle_weights.values()) for text, shingle_weights in weights.items()
    }
    clusters = {text: {text} for text in shingle_counts}
    for left, right in combinations(shingle_counts, 2):
        intersection = sum(
            min(weights[left][s], weights[right][s])
            for s in weights[left].keys() & weights[right].keys()
        )
        if (
            intersection
            and intersection / (totals[left] + totals[right] - intersection)
            >= threshold
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    for doc_id, text in rows:
        member_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") in clusters[text or ""]
        ]
        yield doc_id, min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        ), len(member_ids)


def make_near_duplicate_rows():
    """Build rows with a large near-duplicate cluster, a transitive chain, a shared passage and punctuation variants."""
    rows = edge_case_rows() + [
        (100 + n, replace_words(generate_text(1, 300), n % 9, n)) for n in range(60)
    ]
    chain_words = generate_text(2, 600).split(" ")
    rows += [
        (200 + n * 7 % 20, " ".join(chain_words[12 * n : 12 * n + 200]))
        for n in range(20)
    ]
    rows += [
        (
            300 + n,
            f"{generate_text(3, 150)} {generate_text(300 + n % 10, 30)} {generate_text(320 + n // 10, 30)}",
        )
        for n in range(30)
    ]
    return rows + [
        (400, "Short one"),
        (401, "short, ONE!"),
        (402, "short two"),
        (403, "?!"),
        (404, "..."),
    ]


@pytest.mark.parametrize("seed", range(4))
def test_signature_match_rate_approximates_weighted_jaccard(seed):
    rng = np.random.default_rng(seed)
    features = rng.integers(0, 2**64, 3 * 5**seed, np.uint64)
    left_weights, right_weights = rng.lognormal(1, 1, (2, len(features))).astype(
        np.float32
    )

    match_rate = (
        minhash_signature(features, left_weights, 4000)
        == minhash_signature(features, right_weights, 4000)
    ).mean()

    assert match_rate == pytest.approx(
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum(),
        abs=0.03,
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(150, leaf) for leaf in range(100, 200)],
        (300, 300),
    ]

    components_df = connected_components(
        create_local_df(spark, edges, "one long, other long")
    )

    assert collect_sorted_rows(components_df) == sort_rows(
        [*[(n, 0) for n in range(1, 40)], *[(n, 100) for n in range(101, 200)]]
    )


@pytest.mark.parametrize("search", [MinHashSearch(), MinHashSearch(shard_bytes=8000)])
def test_edge_cases_match_brute_force(spark, search):
    clusters_df = find_near_duplicates(
        documents(spark, make_near_duplicate_rows(), clashing=True), search
    )

    assert collect_sorted_rows(clusters_df, *COLUMNS) == sort_rows(
        brute_force_near_dedup(make_near_duplicate_rows())
    )


def test_large_clusters_below_similarity_threshold_are_not_merged(spark):
    originals = [
        f"{generate_text(1, 200)} {generate_text(seed, 35)}" for seed in (2, 3)
    ]
    rows = [(n, replace_words(originals[n % 2], 1, n)) for n in range(600)]

    clusters_df = find_near_duplicates(
        documents(spark, rows), MinHashSearch(shard_bytes=300_000)
    )

    assert collect_sorted_rows(clusters_df, *COLUMNS) == sort_rows(
        (n, n % 2, 300) for n in range(600)
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rows = edge_case_rows() + [
        (100 + n, replace_words(generate_text(1, 300), 1, n)) for n in range(30)
    ]
    docs = documents(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in (1, 3, 4, 5, 6, 7, None, -8, 2**62, 9, 100)
    )


def test_empty_table_and_texts_without_words(spark):
    assert not collect_sorted_rows(find_near_duplicates(documents(spark, [])))
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, [(1, None), (2, "")])), *COLUMNS
    ) == [(1, 1, 2), (2, 1, 2)]


def test_job_matches_brute_force(spark, small_dir):
    clusters_df = jobs.near_duplicate_classes(spark, small_dir)

    assert collect_sorted_rows(clusters_df, *COLUMNS) == sort_rows(
        brute_force_near_dedup(read_document_rows(spark, small_dir))
    )
