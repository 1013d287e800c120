"""Document quality classifier that combines text features with site-level priors.

Two binary traits are learnt from labelled documents: `quality` and `toxic`. Each has a logistic regression over style
features and the most predictive words. `site_priors` then combines the text scores with host and path priors.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.joins import filter_documents
from fitloom.llm.lexicon import Lexicon, fit_lexicons, top_lifts
from fitloom.llm.ragged import distinct_per_row, parent_indices
from fitloom.llm.site_priors import with_site_posteriors
from fitloom.llm.texts import Texts, Words, map_texts, text_sha256
from fitloom.models.logistic import LogisticRegression
from fitloom.runtime.batches import repartition_if_small, to_lists
from fitloom.runtime.bounded import collect_single_row
from fitloom.runtime.concurrency import run_concurrently
from fitloom.runtime.stages import Fitted
from fitloom.runtime.storage import materialize, release

TRAITS = ("quality", "toxic")

# Byte classes whose frequencies are used as style features. Any other ASCII byte except a-z counts as a symbol.
_BYTE_KINDS = (string.ascii_uppercase, string.digits, ".,;:'\"()-", "!?", " \t\r", "\n")
_ORDINARY_KIND = len(_BYTE_KINDS) + 1
_KIND_OF_BYTE = bytes(
    (
        _ORDINARY_KIND
        if byte > 127 or chr(byte) in string.ascii_lowercase
        else next(
            (kind for kind, chars in enumerate(_BYTE_KINDS) if chr(byte) in chars),
            len(_BYTE_KINDS),
        )
    )
    for byte in range(256)
)


@dataclass
class QualityModel(Fitted):
    """Fitted classifier whose `transform` adds the text-only log odds `quality_logit` and `toxic_logit`.

    For each trait, `base_rates` holds the positive rate in the training set, and `weights` holds the coefficients of
    the style and `cues` features, followed by the intercept.
    """

    cues: dict[str, Lexicon]
    weights: dict[str, list[float]]
    base_rates: dict[str, float]
    cues_read: int = 3

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cues, cues_read = self.cues, self.cues_read
        weights = np.array([self.weights[trait] for trait in TRAITS])

        def score(texts: Texts) -> pa.Array:
            return to_lists(
                _extract_features(texts, cues, cues_read) @ weights[:, :-1].T
                + weights[:, -1]
            )

        logit_cols = [f"{trait}_logit" for trait in TRAITS]
        scored = dataset.withColumn(
            logit_cols[0], map_texts(score, "array<double>", F.make_valid_utf8("text"))
        )
        return scored.withColumns(
            {name: F.col(logit_cols[0])[index] for index, name in enumerate(logit_cols)}
        )

    def assess(
        self, documents: DataFrame, host: Column, path: Column, threshold: float = 0.5
    ) -> DataFrame:
        """Return each document's `doc_id`, `keep`, `host`, `path`, and per-trait posterior, prior and log odds.

        A document is kept if `quality` is at least `threshold` and `toxic` is below 0.5. Null, empty or whitespace-only
        text is scored as empty and never kept. Null hosts and paths form their own groups. Null and duplicate ids pass
        through unchanged, and every row contributes to its site's statistics. Long texts are not truncated. Other
        columns are ignored regardless of name. Empty input returns no rows.
        """
        with_sites = repartition_if_small(
            documents.select("doc_id", "text", host.alias("host"), path.alias("path"))
        )
        text_metadata = {
            "text_sha256": text_sha256(),
            "has_text": F.coalesce(F.col("text").rlike(r"\S"), F.lit(False)),
        }
        scored = materialize(
            self.transform(with_sites.withColumns(text_metadata)).drop("text")
        )
        posteriors = with_site_posteriors(
            scored, self.base_rates, F.struct("doc_id", "text_sha256")
        )
        keep = (
            F.col("has_text") & (F.col("quality") >= threshold) & (F.col("toxic") < 0.5)
        )
        score_cols = [
            f"{trait}{suffix}"
            for trait in TRAITS
            for suffix in ("", "_prior", "_logit")
        ]
        return posteriors.select(
            "doc_id", keep.alias("keep"), "host", "path", *score_cols, "text_sha256"
        )

    def drop_rejected(
        self, documents: DataFrame, host: Column, path: Column, threshold: float = 0.5
    ) -> DataFrame:
        """Return the documents that `assess` keeps, preserving all columns.

        Rows with the same id and text are kept or dropped together.
        """
        return filter_documents(
            documents, self.assess(documents, host, path, threshold), "keep"
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_cues: int = 2000,
    cost: float = 3.0,
    cues_read: int = 3,
) -> QualityModel:
    """Fit a model on up to `max_examples` documents labelled 0 or 1 in `labels` (`doc_id`, `quality`, `toxic`).

    Examples are sampled by id hash and deduplicated by text. Up to `max_cues` predictive words and stems are kept per
    trait, and the `cues_read` strongest matches in each text are used as features. Null labels are ignored for that
    trait, and conflicting labels resolve to 1. A trait without examples of both classes cannot be fitted and falls
    back to a constant model that scores every text as acceptable.
    """
    examples = materialize(_sample_examples(documents, labels, max_examples))
    count_aggs = [
        F.array(F.count_if(F.col(trait) == 0), F.count_if(F.col(trait) == 1)).alias(
            trait
        )
        for trait in TRAITS
    ]
    class_counts = collect_single_row(examples.agg(*count_aggs))
    trainable = {
        trait: class_counts[trait] for trait in TRAITS if min(class_counts[trait])
    }
    cues = fit_lexicons(examples, trainable, max_cues)
    features = map_texts(
        lambda texts: to_lists(_extract_features(texts, cues, cues_read)),
        "array<double>",
        "text",
    )
    training_data = materialize(
        repartition_if_small(examples).select(*TRAITS, features.alias("features"))
    )

    def fit_trait(trait: str) -> tuple[list[float], float]:
        if trait not in trainable:
            rate = 0.99 if trait == "quality" else 0.01
            num_features = _extract_features(
                Texts.of(pa.array([""])), cues, cues_read
            ).shape[1]
            return [0.0] * num_features + [math.log(rate / (1 - rate))], rate
        model = LogisticRegression(cost, l1_ratio=0.9, label=trait).fit(training_data)
        return [*model.coefficients, model.intercept], class_counts[trait][1] / sum(
            class_counts[trait]
        )

    weights, base_rates = zip(
        *run_concurrently(documents.sparkSession, fit_trait, TRAITS)
    )
    release(examples, training_data)
    return QualityModel(
        cues, dict(zip(TRAITS, weights)), dict(zip(TRAITS, base_rates)), cues_read
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    label_aggs = [F.max(F.col(trait).cast("int")).alias(trait) for trait in TRAITS]
    valid_labels = (
        labels.select("doc_id", *TRAITS)
        .dropna(subset="doc_id")
        .dropna("all", subset=TRAITS)
    )
    sampled = (
        valid_labels.groupBy("doc_id")
        .agg(*label_aggs)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = documents.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    deduplicated = labelled.groupBy("doc_id", *TRAITS).agg(
        F.make_valid_utf8(F.max("text")).alias("text")
    )
    return deduplicated.groupBy("text").agg(*label_aggs)


def _extract_features(
    texts: Texts, cues: dict[str, Lexicon], cues_read: int
) -> np.ndarray:
    """Return one feature row per text: style features, then the lifts of its most predictive words for each trait."""
    words = texts.words()
    lifts = [top_lifts(words, lexicon, cues_read) for lexicon in cues.values()]
    return np.column_stack([_style_features(texts, words), *lifts])


def _style_features(texts: Texts, words: Words) -> np.ndarray:
    """Compute features for text length, word length, byte class ratios and word repetition.

    Ratios are noisy for very short texts, so they are smoothed as if each text had a few extra ordinary words.
    """
    num_texts = len(texts)
    num_kinds = _ORDINARY_KIND + 1
    bin_ids = np.repeat(
        np.arange(num_texts) * num_kinds, texts.sizes
    ) + texts.translated(_KIND_OF_BYTE)
    byte_counts = np.bincount(bin_ids, minlength=num_texts * num_kinds).reshape(
        num_texts, num_kinds
    )[:, :_ORDINARY_KIND]
    lengths = np.diff(words.bounds)
    rows = parent_indices(lengths)
    unigram_rows, _, unigram_counts = distinct_per_row(rows, words.codes)
    is_same_text = rows[1:] == rows[:-1]
    bigrams = (
        words.codes[:-1].astype(np.int64) * len(words.vocabulary) + words.codes[1:]
    )[is_same_text]
    bigram_rows, _, bigram_counts = distinct_per_row(rows[1:][is_same_text], bigrams)
    word_bytes = words.byte_ends - words.byte_starts
    word_counts = [
        lengths - np.bincount(unigram_rows, minlength=num_texts),
        np.bincount(bigram_rows, bigram_counts - 1, num_texts),
        np.sqrt(
            np.bincount(
                unigram_rows, unigram_counts * (unigram_counts - 1.0), num_texts
            )
        ),
        np.bincount(rows[word_bytes <= 3], minlength=num_texts),
        np.bincount(rows[word_bytes > 20], minlength=num_texts),
    ]
    ratios = np.c_[
        byte_counts / (texts.sizes[:, None] + 30),
        np.array(word_counts).T / (lengths[:, None] + 5),
    ]
    return np.c_[
        np.log1p(lengths) / 5,
        np.log((texts.sizes + 30) / (lengths + 5)),
        4 * ratios,
        4 * np.sqrt(ratios),
    ]
