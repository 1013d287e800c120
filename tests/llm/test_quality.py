import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from fitloom.llm import jobs
from fitloom.llm.quality import QualityModel, fit_quality_model
from fitloom.llm.site_priors import parse_site, with_site_posteriors
from fitloom.llm.tables import SCHEMAS, read_corpus_table
from fitloom.runtime.bounded import create_local_df
from tests.brute_force import logistic_kkt_violation, add_intercept
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    collect_sorted_rows,
)
from tests.support import collect, read_frame


def compute_posteriors(spark, rows):
    indexed_rows = [(row_id, *row) for row_id, row in enumerate(rows)]
    scored_df = create_local_df(
        spark, indexed_rows, "id long, host string, path string, good_logit double"
    )
    return collect(with_site_posteriors(scored_df, {"good": 0.5}, F.col("id")), "id")


def simulate_verdicts(host_strength, path_strength):
    """Sample saturated logits for 60 hosts x 8 paths x 20 documents from the hierarchical model (global rate 0.6)."""
    rng = np.random.default_rng(0)
    rows = []
    rates = []
    for host in range(60):
        host_rate = rng.beta(0.6 * host_strength, 0.4 * host_strength)
        for path in range(8):
            path_rate = rng.beta(
                host_rate * path_strength, (1 - host_rate) * path_strength
            )
            rows += [
                (f"h{host}", f"p{path}", 30.0 if rng.random() < path_rate else -30.0)
                for _ in range(20)
            ]
            rates += [path_rate] * 20
    return rows, np.array(rates)


def test_estimated_priors_approximate_priors_from_true_strengths(spark):
    rows, true_rates = simulate_verdicts(host_strength=6, path_strength=10)
    result_pdf = compute_posteriors(spark, rows)
    is_good = (result_pdf.good_logit > 0).astype(float)
    host_positives, path_positives = (
        is_good.groupby(site).transform("sum") - is_good
        for site in (result_pdf.host, result_pdf.host + result_pdf.path)
    )
    expected_prior = (path_positives + 10 * (host_positives + 6 * 0.6) / (159 + 6)) / (
        19 + 10
    )

    assert np.abs(result_pdf.good_prior - expected_prior).mean() < 0.01
    assert np.mean((result_pdf.good_prior - true_rates) ** 2) < 0.8 * np.mean(
        (path_positives / 19 - true_rates) ** 2
    )


def test_posteriors_match_reference_hierarchical_model_on_unbalanced_sites(spark):
    def estimate_prior_strength(sites, parents):
        size = sites.transform("size")
        rate = sites.transform("mean")
        parent_size = parents.transform("size")
        parent_rate = parents.transform("mean")
        variance = parent_rate * (1 - parent_rate) * (1 - size / parent_size)
        sampling_variance = (variance / size).sum()
        return (variance.sum() - sampling_variance) / (
            ((rate - parent_rate) ** 2).sum() - sampling_variance
        ) - 1

    rng = np.random.default_rng(1)
    rows = [
        (*site, logit * rng.uniform(0.05, 0.2))
        for *site, logit in simulate_verdicts(6, 4)[0]
        if rng.random() < 0.4
    ]
    result_pdf = compute_posteriors(spark, rows)
    probability = 1 / (1 + np.exp(-result_pdf.good_logit))
    corpus, hosts, paths = (
        probability.groupby(site)
        for site in (
            result_pdf.id * 0,
            result_pdf.host,
            result_pdf.host + result_pdf.path,
        )
    )
    prior = probability.mean()
    for sites, strength in (
        (hosts, estimate_prior_strength(hosts, corpus)),
        (paths, estimate_prior_strength(paths, hosts)),
    ):
        prior = (sites.transform("sum") - probability + strength * prior) / (
            sites.transform("size") - 1 + strength
        )

    assert_allclose(result_pdf.good_prior, prior)
    assert_allclose(
        result_pdf.good,
        probability * prior / (probability * prior + (1 - probability) * (1 - prior)),
    )


def test_priors_shrink_to_global_rate_for_homogeneous_sites(spark):
    assert (
        compute_posteriors(spark, simulate_verdicts(1e6, 1e6)[0]).good_prior.std()
        < 0.02
    )


def test_ambiguous_text_posterior_reflects_site_rate_and_sample_size(spark):
    sites = [
        ("big", "fine"),
        ("big", "spam"),
        ("big", "new"),
        ("small", "p"),
        ("unseen", "p"),
        (None, None),
    ]
    rows = [(*site, 0.0) for site in sites] + simulate_verdicts(6, 10)[0]
    rows += (
        [("big", "fine", 30.0)] * 20
        + [("big", "spam", -30.0)] * 200
        + [("small", "p", -30.0)]
    )
    good_path, spam_path, new_path, small_host, unseen_host, null_host = (
        compute_posteriors(spark, rows).good[:6]
    )

    assert spam_path < 0.02 < new_path < 0.2 < small_host < unseen_host < good_path
    assert unseen_host == pytest.approx(null_host) == pytest.approx(0.6, abs=0.07)


def test_parse_site_extracts_host_and_top_level_path(spark):
    urls = [
        "https://WWW.Example.org/blog/2024/a.html?x=/y/",
        "http://example.org/a.html",
        "not a url",
        None,
    ]
    sites_df = create_local_df(
        spark, list(enumerate(urls)), "id long, url string"
    ).select("id", *parse_site("url"))

    assert collect_sorted_rows(sites_df) == [
        (0, "example.org", "blog"),
        (1, "example.org", None),
        (2, None, None),
        (3, None, None),
    ]


def test_held_out_accuracy_after_save_and_load(spark, data_dir, out):
    docs, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    fit_quality_model(docs, labels_df.filter("doc_id % 4 > 0")).save(out)
    scored_pdf = collect(QualityModel.load(out).assess(docs, *jobs.document_site()))
    holdout_pdf = scored_pdf.merge(
        read_frame(data_dir, "labels").query("doc_id % 4 == 0"),
        on="doc_id",
        suffixes=("", "_label"),
    )

    assert len(scored_pdf) == docs.count()
    assert ((holdout_pdf.quality >= 0.5) == holdout_pdf.quality_label).mean() > 0.95
    assert ((holdout_pdf.toxic >= 0.5) == holdout_pdf.toxic_label).mean() > 0.95
    assert (
        holdout_pdf.keep == (holdout_pdf.quality_label > holdout_pdf.toxic_label)
    ).mean() > 0.95


def reference_features(text, cues):
    data = text.encode()
    words = re.findall(rb"[a-z0-9\x80-\xff]+", data.lower())
    char_classes = [
        rb"[A-Z]",
        rb"[0-9]",
        rb"[-.,;:'\"()]",
        rb"[!?]",
        rb"[ \t\r]",
        rb"\n",
    ]
    byte_counts = [len(re.findall(pattern, data)) for pattern in char_classes]
    byte_counts.append(len(re.findall(rb"[^a-z\x80-\xff]", data)) - sum(byte_counts))
    word_stats = [
        len(words) - len(set(words)),
        len(words[1:]) - len(set(pairwise(words))),
        sum(count * (count - 1) for count in Counter(words).values()) ** 0.5,
        sum(len(word) <= 3 for word in words),
        sum(len(word) > 20 for word in words),
    ]
    ratios = np.r_[
        np.divide(byte_counts, len(data) + 30), np.divide(word_stats, len(words) + 5)
    ]
    features = [
        np.log1p(len(words)) / 5,
        np.log((len(data) + 30) / (len(words) + 5)),
        *4 * ratios,
        *4 * ratios**0.5,
    ]
    lookup_keys = [
        [word, *(f"{word[:end]}-" for end in reversed(range(len(word))))]
        for word in map(bytes.decode, {*words})
    ]
    for lexicon in cues.values():
        lifts = [
            next((lexicon[cue] for cue in word_keys if cue in lexicon), 0)
            for word_keys in lookup_keys
        ]
        features += sorted([*lifts, 0, 0, 0], reverse=True)[:3]
    return features


def test_classifiers_satisfy_kkt_conditions_on_reference_features(spark):
    # The low-quality and toxic texts are synthetic, and every tenth label is flipped.
    rng, texts, label_rows = random.Random(0), [], []
    for doc_id in range(150):
        is_low_quality = rng.random() < 0.4
        is_toxic = rng.random() < 0.3
        text = generate_text(doc_id, rng.randint(5, 80)).replace(
            " ", " BUY NOW!! #7\n", 4 * is_low_quality
        )
        texts.append(f"{text} grümble{doc_id}x" if is_toxic else text)
        label_rows.append(
            (
                doc_id,
                int(is_low_quality == (doc_id % 10 == 0)),
                int(is_toxic != (doc_id % 10 == 5)),
            )
        )
    docs = documents(spark, list(enumerate(texts)))
    model = fit_quality_model(
        docs, create_local_df(spark, label_rows, SCHEMAS["labels"]), cost=3.0
    )
    features = np.array([reference_features(text, model.cues) for text in texts])
    scored_pdf = collect(model.transform(docs), "doc_id")

    for target, labels in zip(("quality", "toxic"), np.array(label_rows).T[1:]):
        weights = np.array(model.weights[target])
        assert model.cues[target]
        assert (
            logistic_kkt_violation(features, labels, weights, cost=3.0, l1_ratio=0.9)
            < 1e-3
        )
        assert_allclose(
            scored_pdf[f"{target}_logit"], add_intercept(features) @ weights, atol=1e-9
        )


def test_handles_edge_case_rows_and_labels(spark):
    # Simulate low-quality texts by inserting symbols between words.
    rows = [
        (100 + n, generate_text(n, 60).replace(" ", " ### " if n % 2 else " "))
        for n in range(40)
    ]
    label_rows = [(100 + n, 1 - n % 2, None) for n in range(30)] + [
        (100, 0, 0),
        (None, 1, 1),
        (1, None, None),
        (7, 1, 0),
    ]
    docs = documents(spark, edge_case_rows() + rows, clashing=True)
    model = fit_quality_model(
        docs, create_local_df(spark, label_rows, SCHEMAS["labels"])
    )
    filtered_df = model.drop_rejected(docs, *jobs.document_site())
    ids = [doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")]

    assert (
        model.assess(docs, *jobs.document_site())
        .dropna(subset=["keep", "quality"])
        .count()
        == docs.count()
    )
    assert filtered_df.dtypes == docs.dtypes
    assert set(ids) & set(range(100, 140)) == set(range(100, 140, 2))
    assert (ids.count(6), ids.count(None), set(ids) & {1, 2, 3}) == (2, 1, set())


def test_model_without_labels_keeps_nonempty_texts_and_handles_empty_input(spark):
    docs = documents(spark, [(1, "some words"), (2, "$$$"), (3, None)])
    model = fit_quality_model(docs, create_local_df(spark, [], SCHEMAS["labels"]))

    assert collect_sorted_rows(
        model.assess(docs, *jobs.document_site()), "doc_id", "keep"
    ) == [(1, True), (2, True), (3, False)]
    assert not collect_sorted_rows(
        model.assess(documents(spark, []), *jobs.document_site())
    )


def test_training_and_scoring_handle_invalid_utf8(spark):
    # The invalid UTF-8 bytes are synthetic test data.
    rows = [
        (n, generate_text(n, 30).encode() + (b" gr\xff\xfemble" if n % 2 else b""))
        for n in range(60)
    ]
    docs = create_local_df(spark, rows, "doc_id long, text binary").withColumn(
        "text", F.col("text").cast("string")
    )
    labels_df = create_local_df(
        spark, [(n, 1, n % 2) for n in range(41)], SCHEMAS["labels"]
    )
    scored_df = fit_quality_model(docs, labels_df).assess(
        docs, F.lit("host"), F.lit("path")
    )

    assert dict(collect_sorted_rows(scored_df, "doc_id", "keep")) == {
        n: not n % 2 for n in range(60)
    }
