"""The license notices in this module are synthetic test data and do not license anything."""

import math
import re

import pytest
from pyspark.sql import functions as F

from fitloom.llm import jobs, licenses
from fitloom.llm.license_templates import TEMPLATES, LicenseTemplate
from fitloom.llm.licenses import filter_by_license, rare_word_postings, scan_licenses
from tests.llm.corpus import (
    documents,
    replace_words,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_rows,
    read_document_rows,
)
from tests.llm.plain import ASCII_LOWERCASE_TABLE
from tests.support import physical_plan

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def places(words, phrase):
    return [
        pos
        for pos, word in enumerate(words)
        if word == phrase[0] and words[pos : pos + len(phrase)] == phrase
    ]


def brute_force_scan(rows, slack=3):
    tokenized_docs = [split_words(text) for _, text in rows]
    word_sets = list(map(set, tokenized_docs))

    def find_notices(words, template):
        (anchor_offset, anchor_phrase), *other_phrases = template.key_phrases
        for start in places(words, anchor_phrase):
            template_start = start - anchor_offset
            if all(
                any(
                    abs(pos - template_start - offset) <= slack
                    for pos in places(words, phrase)
                )
                for offset, phrase in other_phrases
            ):
                idf = [
                    1
                    + math.log(
                        (1 + len(rows))
                        / (1 + sum(w in word_set for word_set in word_sets))
                    )
                    for w in template.words
                ]
                windows = [
                    words[max(pos - slack, 0) : max(pos + slack + 1, 0)]
                    for pos in range(template_start, template_start + len(idf))
                ]
                matched_weight = sum(
                    weight
                    for weight, word, window in zip(idf, template.words, windows)
                    if word in window
                )
                yield start, template.name, template.label, round(
                    matched_weight / sum(idf), 9
                )

    notices_per_doc = [
        sorted(
            notice for template in TEMPLATES for notice in find_notices(words, template)
        )
        for words in tokenized_docs
    ]
    return sort_rows(
        (doc_id, len(words), notices)
        for (doc_id, _), words, notices in zip(rows, tokenized_docs, notices_per_doc)
    )


def run_license_scan(spark, rows, **options):
    docs = documents(spark, rows, clashing=True).withColumns(
        dict.fromkeys(["words", "hits", "notices"], F.lit(1))
    )
    results = []
    for doc_id, n_words, notices, labels, score in collect_sorted_rows(
        scan_licenses(docs, **options)
    ):
        assert labels == sorted({notice["label"] for notice in notices})
        assert (
            0 <= score == max((notice["score"] for notice in notices), default=0) <= 1
        )
        results.append(
            (
                doc_id,
                n_words,
                [
                    (*list(notice.values())[:3], round(notice["score"], 9))
                    for notice in notices
                ],
            )
        )
    return sort_rows(results)


def test_indexed_scan_matches_brute_force(spark):
    notices = [re.sub("[{}]", "", template.text) for template in TEMPLATES]
    texts = [
        *notices,
        " ".join(notices * 2).upper(),
        "cc by nc " * 500,
        "nc cc by cc by nc by nc",
        "mit license",
    ]
    texts += [
        f"{generate_text(n, 9)} {replace_words(notice, 1, n)} {generate_text(n, 5)}"
        for n, notice in enumerate(notices * 4)
    ]
    texts += [notice.replace(" of ", " of one two ") for notice in notices]
    rows = [*edge_case_rows(), *enumerate(texts, 100), *[(None, notices[0])] * 2]

    assert run_license_scan(spark, rows) == brute_force_scan(rows)


def test_scan_handles_custom_template_and_empty_input(spark):
    template = LicenseTemplate("own", "house", "Shared by the {Kite Guild} for {free}")
    texts = [
        "Shared by the KITE-guild for free!",
        "kite guild for quite free",
        "kite guild for not at all free",
        "guild kite for free",
        "\N{KELVIN SIGN}ite guild for free",
    ]
    exact_match, shifted_match, *unmatched = run_license_scan(
        spark, list(enumerate(texts)), templates=[template], slack=1
    )

    assert exact_match == (0, 7, [(3, "own", "house", 1.0)])
    assert [(start, 0 < score < 0.5) for start, _, _, score in shifted_match[2]] == [
        (0, True)
    ]
    assert [notices for _, _, notices in unmatched] == [[], [], []]
    assert (
        run_license_scan(spark, [])
        == collect_sorted_rows(filter_by_license(documents(spark, []), ["mit"]))
        == []
    )


@pytest.mark.parametrize(
    ("allowed", "keep_unlabelled", "min_score"),
    [({"mit", "cc-by-nc"}, True, 0), ({"mit"}, False, 0.7), (set(), True, 0)],
)
def test_license_filter_preserves_allowed_rows_without_shuffle(
    spark, allowed, keep_unlabelled, min_score
):
    texts = [
        "Released under the MIT License.",
        "Released under the MIT License; cc by nc",
        "Under CC BY-NC-ND 4.0",
    ]
    rows = [*edge_case_rows(), *enumerate(texts, 100), *[(None, texts[0])] * 2]
    docs = documents(spark, rows, clashing=True).withColumns(
        dict.fromkeys(["words", "row", "labels"], F.lit(1))
    )
    scanned_rows = zip(
        rows,
        sorted(
            brute_force_scan([(index, text) for index, (_, text) in enumerate(rows)])
        ),
    )
    labels_by_text = {
        text: {n[2] for n in notices if n[3] >= min_score}
        for (_, text), (_, _, notices) in scanned_rows
    }
    expected_texts = {
        text
        for text, labels in labels_by_text.items()
        if (labels <= allowed if labels else keep_unlabelled)
    }
    filtered_df = filter_by_license(docs, allowed, keep_unlabelled, min_score)
    plan = physical_plan(filtered_df)

    assert filtered_df.dtypes == docs.dtypes and 0 < len(expected_texts) < len(
        labels_by_text
    )
    assert collect_sorted_rows(filtered_df) == [
        row
        for row in collect_sorted_rows(docs)
        if row[docs.columns.index("text")] in expected_texts
    ]
    assert plan.count("regexp_extract_all") == 1 and not re.search(
        "Python|Arrow|Join|hashpartitioning", plan
    )


def test_postings_include_only_rarest_required_words():
    templates = [
        LicenseTemplate("a", "a", "rarest {the odd one} {last}"),
        LicenseTemplate("b", "b", "{odd}"),
    ]
    postings = rare_word_postings(
        templates, {"rarest": 9, "the": 1, "odd": 5, "one": 2, "last": 3}
    )

    assert {
        word: [tuple(posting.values()) for posting in posting_list]
        for word, posting_list in postings.items()
    } == {
        "odd": [(0, 1, 0), (1, 0, 0), (1, 0, 1)],
        "one": [(0, 2, 1)],
    }


def test_rejects_invalid_templates_and_unknown_labels(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_TEMPLATE_WORDS", 10)

    with pytest.raises(ValueError, match="key phrases"):
        LicenseTemplate("vague", "vague", "Some rights {!}")
    with pytest.raises(ValueError, match="label MIT"):
        filter_by_license(documents(spark, []), ["MIT"])
    with pytest.raises(ValueError, match="between 1 and 10 words"):
        scan_licenses(documents(spark, []))


def test_job_counts_every_base_phrase_without_python_udfs(spark, data_dir):
    report_df = jobs.document_licenses(spark, data_dir)
    expected = []
    for doc_id, text in read_document_rows(spark, data_dir):
        words = split_words(text)
        matches = {
            pos: label
            for phrase, label in BASE_PHRASES.items()
            for pos in places(words, phrase.split())
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *position_bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    plan = physical_plan(report_df)
    rows = collect_sorted_rows(report_df)

    assert [row[:6] for row in rows] == sort_rows(expected)
    assert all(
        set(base_labels.split(",")) - {""} <= set(labels.split(","))
        for *_, base_labels, labels, _ in rows
    )
    assert {"mit", "gpl-3"} <= {row[6] for row in rows}
    assert not re.search("Python|Arrow|Pandas|Join|from_json", plan)
    assert plan.count("regexp_extract_all") == 1
