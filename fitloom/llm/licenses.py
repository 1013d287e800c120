"""Detect license notices using a positional inverted index of their rarest words.

A single aggregation computes the IDF of every template word across all documents. For each template, the two
highest-IDF words of its first key phrase are indexed with their offsets. Only document words that have postings are
looked up. When both words' postings imply the same start position, the key phrases are verified and the notice is
scored. Indexed words are required for a match, so no notice is missed. No text is shuffled, and no Python runs on the
executors.
"""

import json
import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.columns import columns
from fitloom.llm.license_templates import TEMPLATES, LicenseTemplate
from fitloom.llm.words import word_list

# Templates are embedded in the query plan as literals, so their total word count is capped.
MAX_TEMPLATE_WORDS = 200_000

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int, rank: int>>>"
_CATALOG_SCHEMA = (
    "array<struct<template: string, label: string, phrases: array<struct<offset: int, words: array<string>>>, "
    "terms: array<struct<offset: int, word: string, weight: double>>>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    slack: int = 3,
) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, `notices`, sorted distinct `labels`, and highest notice `score`.

    Each notice has a `start` (the zero-based word position of its first key phrase), a `template`, a `label`, and a
    `score` (the IDF-weighted fraction of template words found at their expected positions). Those words, and any later
    key phrases, may be shifted by up to `slack` words. Documents without notices score 0.

    Notices may overlap, and those with the same start are ordered by template. Null text is treated as empty, and long
    texts are not truncated. Every input row produces one output row and counts toward the IDF, even with a null or
    duplicate `doc_id`. Other columns are ignored regardless of their names. Empty input produces empty output.
    """
    return _with_notices(documents, F.col("doc_id"), templates, slack).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "notices",
        F.sort_array(F.array_distinct("notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def filter_by_license(
    documents: DataFrame,
    allowed: Collection[str],
    keep_unlabelled: bool = True,
    min_score: float = 0.0,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    slack: int = 3,
) -> DataFrame:
    """Keep documents in which every notice that `scan_licenses` scores at least `min_score` has an `allowed` label.

    Documents without such notices, including those with null or empty text, are kept only if `keep_unlabelled` is set.
    Rows are filtered without a shuffle, including duplicates and rows with null ids, and long texts are not truncated.
    All columns are preserved regardless of their names. Empty input produces empty output. Raises `ValueError` if
    `allowed` contains a label that no template has.
    """
    if unknown := set(allowed) - {template.label for template in templates}:
        raise ValueError(f"No template has the label {', '.join(sorted(unknown))}")
    scanned_df = _with_notices(
        documents, F.struct(columns(documents.columns)).alias("row"), templates, slack
    )
    labelled_df = scanned_df.withColumn(
        "labels", F.filter("notices", lambda notice: notice.score >= min_score).label
    )
    all_allowed = F.forall("labels", lambda label: label.isin(list(allowed)))
    should_keep = F.when(F.size("labels") > 0, all_allowed).otherwise(keep_unlabelled)
    # Avoid a filter: predicate pushdown would move it below the `words` projection and re-tokenize at every reference.
    return labelled_df.select(F.inline(F.when(should_keep, F.array("row"))))


def _with_notices(
    documents: DataFrame,
    passthrough: Column,
    templates: Sequence[LicenseTemplate],
    slack: int,
) -> DataFrame:
    """Return each document's `passthrough` column along with its `words` and detected `notices`."""
    if not 0 < sum(len(template.words) for template in templates) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"The templates must hold between 1 and {MAX_TEMPLATE_WORDS} words"
        )
    tokenized_df = documents.select(
        passthrough, word_list(F.col("text")).alias("words")
    )
    idf = compute_idf(
        tokenized_df,
        sorted({word for template in templates for word in template.words}),
    )
    postings = rare_word_postings(templates, idf)
    catalog = _nested_literal(
        [_build_catalog_entry(template, idf) for template in templates], _CATALOG_SCHEMA
    )

    def get_template(candidate: Column) -> Column:
        return F.get(catalog, F.pmod(candidate, len(templates)).cast("int"))

    def get_start(candidate: Column) -> Column:
        return F.floor(candidate / len(templates))

    def build_notice(candidate: Column) -> Column:
        template = get_template(candidate)
        start = get_start(candidate)
        fields = [template[name].alias(name) for name in ("template", "label")]
        return F.struct(
            start.alias("start"),
            *fields,
            _coverage(template.terms, start, slack).alias("score"),
        )

    hits_df = tokenized_df.withColumn(
        "hits", _lookup_postings(postings, len(templates))
    )
    verified = F.filter(
        _intersect_candidates("hits"),
        lambda c: _has_key_phrases(get_template(c).phrases, get_start(c), slack),
    )
    return hits_df.withColumn(
        "notices", F.sort_array(F.transform(verified, build_notice))
    )


def compute_idf(split: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute the smoothed IDF, `1 + ln((1 + N) / (1 + df))`, of each vocabulary word over the `words` column."""
    # Words are never empty, so the empty string serves as a sentinel for counting documents.
    terms = F.array_append(
        F.array_distinct(F.filter("words", lambda word: word.isin(vocabulary))), ""
    )
    doc_freqs = dict(
        split.select(F.explode_outer(terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def rare_word_postings(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> dict[str, list[dict]]:
    """Build posting lists for the two rarest words in each template's first key phrase.

    Each posting has the `template` index, the word's `offset` in the phrase, and its `rank` by IDF. A single-word
    phrase uses that word for both ranks.
    """
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        _, phrase = template.key_phrases[0]
        ranked_words = sorted(enumerate(phrase), key=lambda entry: -idf[entry[1]])
        for rank in (0, 1):
            offset, word = ranked_words[rank % len(phrase)]
            postings[word].append(
                {"template": template_id, "offset": offset, "rank": rank}
            )
    return postings


def _build_catalog_entry(template: LicenseTemplate, idf: Mapping[str, float]) -> dict:
    """Build a template's catalog entry, with all offsets relative to its first key phrase."""
    origin, _ = template.key_phrases[0]
    phrases = [
        {"offset": pos - origin, "words": words} for pos, words in template.key_phrases
    ]
    terms = [
        {"offset": pos, "word": word, "weight": idf[word]}
        for pos, word in enumerate(template.words, -origin)
    ]
    return {
        "template": template.name,
        "label": template.label,
        "phrases": phrases,
        "terms": terms,
    }


def _lookup_postings(postings: Mapping[str, list[dict]], templates: int) -> Column:
    """Look up `words` and return each posting's `rank` and `candidate`, encoded as start * templates + template."""
    index = _nested_literal(postings, _POSTINGS_SCHEMA)

    def build_hit(place: Column, posting: Column) -> Column:
        candidate = (place - posting.offset).cast("long") * templates + posting.template
        return F.struct(posting.rank.alias("rank"), candidate.alias("candidate"))

    def lookup_word(word: Column, place: Column) -> Column:
        return F.when(
            word.isin(list(postings)),
            F.transform(index[word], lambda posting: build_hit(place, posting)),
        )

    return F.flatten(F.array_compact(F.transform("words", lookup_word)))


def _intersect_candidates(hits_col: str) -> Column:
    """Return the candidates matched by both the rarest and the second-rarest word."""

    def get_candidates(rank: int) -> Column:
        return F.filter(hits_col, lambda hit: hit.rank == rank).candidate

    return F.array_intersect(get_candidates(0), get_candidates(1))


def _has_key_phrases(phrases: Column, start: Column, slack: int) -> Column:
    def matches_at(phrase: Column, place: Column) -> Column:
        span = F.slice("words", (place + 1).cast("int"), F.size(phrase))
        return F.when(place >= 0, span == phrase).otherwise(False)

    def is_present(phrase: Column) -> Column:
        positions = _positions_within_slack(
            start + phrase.offset, F.when(phrase.offset == 0, 0).otherwise(slack)
        )
        return F.exists(positions, lambda place: matches_at(phrase.words, place))

    return F.forall(phrases, is_present)


def _coverage(terms: Column, start: Column, slack: int) -> Column:
    def is_present(term: Column) -> Column:
        positions = _positions_within_slack(start + term.offset, slack)
        return F.exists(
            positions,
            lambda place: F.get("words", place.cast("int")).eqNullSafe(term.word),
        )

    def sum_weights(selected_terms: Column) -> Column:
        return F.aggregate(
            selected_terms, F.lit(0.0), lambda acc, term: acc + term.weight
        )

    return sum_weights(F.filter(terms, is_present)) / sum_weights(terms)


def _positions_within_slack(place: Column, slack: Column | int) -> Column:
    return F.sequence(place - slack, place + slack)


def _nested_literal(value: object, schema: str) -> Column:
    """Encode a nested value as a single JSON literal, which the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(value)), schema)
