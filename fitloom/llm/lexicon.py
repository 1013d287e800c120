"""Learn lexicons of the words that predict a trait from labelled texts.

A cue is either a whole word or a stem such as `worth-`, a short prefix of a longer word. Inflected and compound forms
share a stem, so a small training set generalizes to unseen word forms.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.ragged import distinct_per_row, parent_indices, concat_ranges
from fitloom.llm.texts import Texts, Words
from fitloom.runtime.batches import repartition_if_small
from fitloom.runtime.bounded import collect_bounded
from fitloom.runtime.storage import materialize, release

_STEM_CHARS = (4, 5, 6, 7)
_MIN_DOC_FREQUENCY = 3

# Maps each cue to its lift: the increase in the log odds of a trait's minority label.
Lexicon = dict[str, float]


def fit_lexicons(
    examples: DataFrame, label_counts: dict[str, list[int]], max_cues: int
) -> dict[str, Lexicon]:
    """Select up to `max_cues` cues per trait that are most significantly associated with its minority label.

    `examples` has a valid UTF-8 `text` and a 0/1/null column per trait; `label_counts` holds its counts of 0s and 1s.
    """
    if not label_counts:
        return {}
    minority_labels = {
        trait: int(positives < negatives)
        for trait, (negatives, positives) in label_counts.items()
    }
    doc_freq_df = materialize(_count_doc_frequencies(examples, minority_labels))
    # Multiple-testing threshold: about one of the candidates reaches this log-likelihood ratio (LLR) by chance.
    min_llr = math.log(doc_freq_df.count() + 1)
    lexicons = {}
    for trait, label in minority_labels.items():
        prior, total, minority = (
            label_counts[trait][label] / sum(label_counts[trait]),
            F.col(f"{trait}_all"),
            F.col(f"{trait}_rare"),
        )
        class_stats = [(minority, prior), (total - minority, 1 - prior)]
        llr = sum(
            F.when(count > 0, count * F.log(count / (total * prob))).otherwise(0)
            for count, prob in class_stats
        )
        lift = F.log((minority / prior + 2) / ((total - minority) / (1 - prior) + 2))
        top_cues_df = (
            doc_freq_df.filter((llr > min_llr) & (lift > 0))
            .orderBy(llr.desc(), "cue")
            .limit(max_cues)
        )
        lexicons[trait] = dict(
            map(
                dict.values,
                collect_bounded(top_cues_df.select("cue", lift), max_cues, "cues"),
            )
        )
    release(doc_freq_df)
    return lexicons


def top_lifts(words: Words, lexicon: Lexicon, top_k: int) -> np.ndarray:
    """Return the `top_k` highest lifts among each text's distinct words, in descending order and padded with 0.

    Each word takes the lift of its longest matching cue, so a whole-word match takes precedence over a stem.
    """
    cues = pa.array(lexicon, pa.string())
    lifts = np.array([*lexicon.values(), 0.0])
    cue_matches = [pc.index_in(form, cues) for form in reversed(_candidate_cues(words))]
    word_lifts = lifts[pc.coalesce(*cue_matches).fill_null(-1).to_numpy()]
    positions = np.flatnonzero((word_lifts > 0)[words.codes])
    rows, codes, _ = distinct_per_row(
        np.searchsorted(words.bounds, positions, "right") - 1, words.codes[positions]
    )
    sort_order = np.lexsort([-word_lifts[codes], rows])
    ranked_lifts = np.zeros((len(words.bounds) - 1, top_k + 1))
    ranked_lifts[rows, np.minimum(concat_ranges(0, np.bincount(rows)), top_k)] = (
        word_lifts[codes[sort_order]]
    )
    return ranked_lifts[:, :top_k]


def _candidate_cues(words: Words) -> list[pa.StringArray]:
    """Return the candidate cues for each vocabulary word, from its shortest stem to the whole word."""
    vocabulary = words.vocabulary.view(pa.string())
    lengths = pc.utf8_length(vocabulary)

    def stem(length: int) -> pa.StringArray:
        prefixes = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "", "-"
        )
        return pc.if_else(pc.greater(lengths, length), prefixes, vocabulary)

    return [*map(stem, _STEM_CHARS), vocabulary]


def _count_doc_frequencies(
    examples: DataFrame, minority_labels: dict[str, int]
) -> DataFrame:
    """Count the labelled texts containing each candidate `cue`, per trait, in total and for the minority label."""

    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in Texts.of(batch["text"]).slices():
                cues, rows, codes = _find_cue_occurrences(texts.words())
                counts = {"cue": cues}
                for trait, label in minority_labels.items():
                    labels = batch[trait][row_slice].fill_null(-1).to_numpy()[rows]
                    counts[f"{trait}_all"] = np.bincount(
                        codes[labels >= 0], minlength=len(cues)
                    )
                    counts[f"{trait}_rare"] = np.bincount(
                        codes[labels == label], minlength=len(cues)
                    )
                yield pa.record_batch(counts)

    count_cols = [
        f"{trait}_{suffix}" for trait in minority_labels for suffix in ("all", "rare")
    ]
    partials_df = repartition_if_small(examples).mapInArrow(
        count_cues, ", ".join(["cue string", *[f"{name} long" for name in count_cols]])
    )
    totals_df = partials_df.groupBy("cue").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    return totals_df.filter(F.greatest(*count_cols) >= _MIN_DOC_FREQUENCY)


def _find_cue_occurrences(
    words: Words,
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Return the distinct candidate cues and their distinct (text index, cue index) occurrences as parallel arrays."""
    forms = _candidate_cues(words)
    cues = pa.concat_arrays(forms).dictionary_encode()
    rows, word_codes, _ = distinct_per_row(
        parent_indices(np.diff(words.bounds)), words.codes
    )
    cue_codes = cues.indices.to_numpy().reshape(len(forms), len(words.vocabulary))[
        :, word_codes
    ]
    return (
        cues.dictionary,
        *distinct_per_row(np.tile(rows, len(forms)), cue_codes.ravel())[:2],
    )
