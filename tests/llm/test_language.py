import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.llm import jobs
from fitloom.llm.language import LanguageIdentifier, LanguageModel
from fitloom.runtime.bounded import create_local_df
from tests.llm.corpus import documents, edge_case_rows, collect_sorted_rows
from tests.support import collect, read_frame

# Synthetic languages. Languages in the same family differ by a single syllable.
SYLLABLES = {
    "a1": "ka ki ku ta ti tu na",
    "a2": "ka ki ku ta ti tu mo",
    "a3": "ka ki ku ta ti tu ré",
    "b1": "ство про ние ко ли ра да",
    "b2": "ство про ние ко ли ра її",
    "c1": "sch ung ver ein ber ach ö",
}
SCHEMA = "doc_id long, text string, lang string"


def make_language_samples(spark, seed, docs_per_language):
    rng, rows = random.Random(seed), []
    for lang, syllables in SYLLABLES.items():
        for _ in range(docs_per_language):
            words = [
                "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
                for _ in range(40)
            ]
            rows.append((len(rows), " ".join(words), lang))
    return create_local_df(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    return LanguageIdentifier(examples=30).fit(make_language_samples(spark, 0, 80))


def test_learns_families_and_distinguishes_similar_languages(spark, model, out):
    model.save(out)
    test_docs = make_language_samples(spark, 1, 30).withColumn("text", F.upper("text"))
    result = collect(LanguageModel.load(out).transform(test_docs))

    assert model.families == [["a1", "a2", "a3"], ["b1", "b2"], ["c1"]]
    assert len(model.machines) == 3 + 3 + 1
    assert (result.lang_pred == result.lang).all()
    assert result.score.between(0.5, 1).all()


def test_prediction_uses_full_text(spark, model):
    docs = create_local_df(
        spark, [(1, "kaki tuna " * 2000 + "schung verein " * 20_000, None)], SCHEMA
    )

    assert collect_sorted_rows(model.transform(docs), "lang_pred") == [("c1",)]


def test_learns_language_with_only_duplicate_texts(spark):
    docs = create_local_df(
        spark,
        [(n, "kaki tuna", "a") for n in range(5000)] + [(0, "schung verein", "c")],
        SCHEMA,
    )
    result = LanguageIdentifier(examples=1).fit(docs).transform(docs)

    assert set(collect_sorted_rows(result, "lang", "lang_pred")) == {
        ("a", "a"),
        ("c", "c"),
    }


def test_handles_edge_cases(spark):
    docs = documents(spark, edge_case_rows(), clashing=True)
    result = collect(
        LanguageIdentifier(family_of={"en": "germanic", "de": "germanic"})
        .fit(docs)
        .transform(docs)
    )
    has_letter = result.text.fillna("").map(lambda text: any(map(str.isalpha, text)))

    assert len(result) == len(edge_case_rows())
    assert set(result.lang_pred[has_letter]) <= {"en", "de"}
    assert set(zip(result.lang_pred[~has_letter], result.score[~has_letter])) == {
        ("und", 0.0)
    }
    assert result.score.between(0, 1).all()


def test_handles_zero_or_one_language_and_empty_input(spark, model):
    def fit_and_predict(rows):
        fitted_model = LanguageIdentifier().fit(create_local_df(spark, rows, SCHEMA))
        return collect_sorted_rows(
            fitted_model.transform(create_local_df(spark, [(1, "word", None)], SCHEMA)),
            "lang_pred",
            "score",
        )

    assert fit_and_predict([]) == [("und", 0.0)]
    assert fit_and_predict([(1, "mot", "fr"), (2, "123", "de")]) == [("fr", 1.0)]
    assert not collect_sorted_rows(model.transform(documents(spark, [])))


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_dir, out
):
    result = collect(jobs.document_languages(spark, data_dir), "doc_id")
    ground_truth = read_frame(data_dir, "documents").sort_values(
        "doc_id", ignore_index=True
    )
    relabelled = ground_truth.assign(
        lang=ground_truth.lang.where(~result.held_out, "zz"), source="other"
    )
    spark.createDataFrame(relabelled).repartition(3).write.parquet(
        f"{out}/documents.parquet"
    )

    assert (result.lang_pred == ground_truth.lang)[result.held_out].mean() > 0.98
    assert collect(jobs.document_languages(spark, out), "doc_id").lang_pred.equals(
        result.lang_pred
    )


def reference_features(text, feature_bits):
    counts = np.zeros(1 << feature_bits)
    for word in re.findall(rb"[a-z\x80-\xff]+", text.lower().encode()):
        for start in range(len(word)):
            trigram = int.from_bytes(
                (b"\0" + word + b"\0")[start : start + 3], "little"
            )
            counts[trigram * 0x9E3779B1 % 2**32 >> 32 - feature_bits] += 1
    return np.sqrt([0.01, *counts[1:] / counts[1:].sum()])


def fit_reference_svm(signed_features, cost):
    """Fit a linear SVM by gradient descent on the primal squared hinge loss."""
    weights = np.zeros(signed_features.shape[1])
    step_size = 1 / (1 + 2 * cost * np.square(signed_features).sum())
    for _ in range(round(12 / step_size)):
        weights -= step_size * (
            weights
            - 2 * cost * np.maximum(1 - signed_features @ weights, 0) @ signed_features
        )
    return weights


def test_pairwise_svm_weights_match_reference(spark):
    docs = make_language_samples(spark, 2, 8)
    estimator = LanguageIdentifier(
        feature_bits=9, family_of={lang: lang[0] for lang in SYLLABLES}
    )
    texts, langs = zip(*collect_sorted_rows(docs, "text", "lang"))
    features = np.array([reference_features(text, 9) for text in texts])
    class_pairs = [
        *combinations("abc", 2),
        *combinations(["a1", "a2", "a3"], 2),
        ("b1", "b2"),
    ]

    for weights, (positive, negative) in zip(
        estimator.fit(docs).machines, class_pairs, strict=True
    ):
        signs = np.array(
            [lang.startswith(positive) - lang.startswith(negative) for lang in langs]
        )
        expected = fit_reference_svm(features * signs[:, None], estimator.cost)
        assert np.linalg.norm(weights - expected) < 0.02 * np.linalg.norm(expected)


def reference_predict(model, text):
    decision_values = iter(
        np.array(model.machines) @ reference_features(text, model.feature_bits)
    )

    def vote_one_vs_one(num_classes):
        margins = [[] for _ in range(num_classes)]
        for positive, negative in combinations(range(num_classes), 2):
            margins[positive].append(next(decision_values))
            margins[negative].append(-margins[positive][-1])
        return max(
            range(num_classes),
            key=lambda i: (sum(margin > 0 for margin in margins[i]), sum(margins[i])),
        )

    family_index, *language_indices = map(
        vote_one_vs_one, [len(model.families), *map(len, model.families)]
    )
    return model.families[family_index][language_indices[family_index]]


def test_mixed_language_predictions_match_reference(spark, model):
    rng = random.Random(5)
    syllables = " ".join(SYLLABLES.values()).upper().split()
    rows = [
        (doc_id, "".join(rng.choices([*syllables, *" ,7" * 4], k=20)))
        for doc_id in range(300)
    ]
    result = dict(
        collect_sorted_rows(
            model.transform(documents(spark, rows)), "doc_id", "lang_pred"
        )
    )

    assert result == {doc_id: reference_predict(model, text) for doc_id, text in rows}
    assert len(set(result.values())) == 6


@pytest.mark.parametrize(
    ("margins", "expected"), [((1, -3, 1), "c"), ((1, -1, 3), "b"), ((1, -1, 1), "a")]
)
def test_breaks_vote_ties_by_total_margin_then_language_order(spark, margins, expected):
    tied_model = LanguageModel(
        [["a", "b", "c"]], [[float(margin), 0.0, 0.0, 0.0] for margin in margins], 2
    )

    assert collect_sorted_rows(
        tied_model.transform(documents(spark, [(1, "word")])), "lang_pred"
    ) == [(expected,)]
