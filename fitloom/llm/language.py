"""Hierarchical language identification: predict the language family, then the language within that family.

Both stages use one-vs-one voting among linear SVMs trained on hashed character n-grams. A classifier trained on just
two related languages can concentrate its weights on the few n-grams that distinguish them.
"""

import math
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.errors import NotConvergedError
from fitloom.functions.columns import column
from fitloom.functions.hashing import uniform
from fitloom.llm.ragged import binary_column, struct_column
from fitloom.llm.texts import Texts, case_folding_table, map_texts
from fitloom.operators.ranking import top_per_group
from fitloom.runtime.batches import Partials, reduce_partitions
from fitloom.runtime.bounded import collect_bounded, create_local_df
from fitloom.runtime.stages import Fitted, Learner
from fitloom.runtime.storage import materialize, release

UNDETERMINED = "und"
MAX_LANGUAGES = 300

_LETTERS = case_folding_table(string.ascii_lowercase)
_PREDICTION_SCHEMA = "struct<lang_pred: string, family: string, score: double>"
_COUNT_BATCH_SIZE = 1 << 18
_MAX_SWEEPS = 1000

# Sigmoid slope that maps a decision value of 1 (the edge of the SVM margin) to 98% confidence.
_CONFIDENCE_SLOPE = 4.0


@dataclass
class LanguageModel(Fitted):
    """Model that adds `lang_pred`, `family` (the family's languages joined by `+`), and a `score` from 0 to 1.

    The score decreases with the predicted class's smallest pairwise margin in either stage. It ranks predictions by
    confidence but is not a calibrated probability. Null texts and texts without letters get `und` with score 0, as do
    all texts if the model has no languages. Voting ties are broken by the larger sum of decision values, then
    alphabetically. Each row is classified independently on its full text. Existing output columns are overwritten.
    """

    families: list[list[str]]
    machines: list[list[float]]
    feature_bits: int

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction = unknown = F.struct(
            F.lit(UNDETERMINED), F.lit(None), F.lit(0.0)
        ).cast(_PREDICTION_SCHEMA)
        if self.families:
            families, bits = self.families, self.feature_bits
            weights = np.array(self.machines, np.float32).reshape(-1, 1 << bits)
            weights_bc = dataset.sparkSession.sparkContext.broadcast(weights)
            text = F.make_valid_utf8("text")
            predicted = map_texts(
                lambda texts: _predict(texts, families, weights_bc.value, bits),
                _PREDICTION_SCHEMA,
                text,
            )
            prediction = F.when(F.col("text").rlike(r"\p{L}"), predicted).otherwise(
                unknown
            )
        scored_df = dataset.withColumn("lang_pred", prediction)
        return scored_df.withColumns(
            {
                name: F.col("lang_pred")[name]
                for name in ("lang_pred", "family", "score")
            }
        )


@dataclass
class LanguageIdentifier(Learner):
    """Estimator that trains on the `text` and non-null `label` of up to `examples` hash-sampled documents per language.

    `family_of` maps languages to families; each unmapped language forms its own family. If it is omitted, the N
    languages are clustered by n-gram similarity into about sqrt(N) families. Each SVM is trained in its own task on at
    most `examples` documents per class. Texts without letters are ignored, and duplicate rows count once. Fitting
    raises an error if there are more than `MAX_LANGUAGES` labels.
    """

    label: str = "lang"
    examples: int = 2000
    feature_bits: int = 12
    cost: float = 3.0
    family_of: Mapping[str, str] | None = None

    def _fit(self, dataset: DataFrame) -> LanguageModel:
        lang = column(self.label).cast("string")
        labelled_df = dataset.select(
            lang.alias("lang"), F.make_valid_utf8("text").alias("text")
        )
        labelled_df = labelled_df.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        counts_df = labelled_df.groupBy("lang").agg(
            F.approx_count_distinct("text").alias("count")
        )
        lang_counts = collect_bounded(counts_df, MAX_LANGUAGES, "languages")
        sample_df = materialize(
            self._sample(
                labelled_df, {row["lang"]: row["count"] for row in lang_counts}
            )
        )
        centroids = self._centres(sample_df, sorted(row["lang"] for row in lang_counts))
        families = (
            _group_by_family(centroids, self.family_of)
            if self.family_of
            else _cluster_families(centroids)
        )
        weights = self._train(sample_df, _one_vs_one_pairs(families))
        release(sample_df)
        return LanguageModel(families, weights, self.feature_bits)

    def _sample(self, labelled_df: DataFrame, lang_counts: dict[str, int]) -> DataFrame:
        """Sample the first distinct texts per language in hash order and return their `rank` and `features`."""
        # Pre-filter so that only rows likely to make the sample are shuffled.
        fractions = [
            (lang, 2 * self.examples / count) for lang, count in lang_counts.items()
        ]
        fractions_df = F.broadcast(
            create_local_df(
                labelled_df.sparkSession, fractions, "lang string, share double"
            )
        )
        hashed_df = labelled_df.join(fractions_df, "lang").withColumn(
            "draw", uniform("language", F.col("text"))
        )
        candidates_df = hashed_df.filter(F.col("draw") < F.col("share")).distinct()
        sample_df = top_per_group(
            candidates_df, [F.col("draw")], ["lang"], self.examples
        )
        bits = self.feature_bits

        def pack_features(texts: Texts) -> pa.Array:
            return binary_column(
                _extract_features(texts, bits).astype(np.float16),
                np.arange(len(texts) + 1) << bits,
            )

        return sample_df.select(
            "lang", "rank", map_texts(pack_features, "binary", "text").alias("features")
        )

    def _centres(
        self, sample_df: DataFrame, languages: list[str]
    ) -> dict[str, np.ndarray]:
        """Compute the L2-normalized feature centroid of each language."""

        def sum_features(batches: Iterator[pa.RecordBatch]) -> Partials:
            for batch in batches:
                lang_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
                features = _unpack_features(batch["features"])
                for lang_id in np.unique(lang_ids):
                    yield lang_id, features[lang_ids == lang_id].sum(
                        axis=0, dtype=np.float64
                    )

        sums = reduce_partitions(
            sample_df, sum_features, partitions=sample_df.rdd.getNumPartitions()
        )
        return {
            languages[lang_id]: total / np.linalg.norm(total)
            for lang_id, total in sorted(sums.items())
        }

    def _train(
        self, sample_df: DataFrame, class_pairs: list[tuple[list[str], list[str]]]
    ) -> list[list[float]]:
        quotas = [
            (svm_id, lang, sign, math.ceil(self.examples / len(languages)))
            for svm_id, class_pair in enumerate(class_pairs)
            for sign, languages in zip((1, -1), class_pair)
            for lang in languages
        ]
        quotas_df = F.broadcast(
            create_local_df(
                sample_df.sparkSession,
                quotas,
                "machine int, lang string, sign int, quota int",
            )
        )
        cost = self.cost

        def train_svm(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("rank", "ascending"), ("lang", "ascending")])
            weights = _fit_linear_svm(
                _unpack_features(rows["features"]).astype(np.float32),
                rows["sign"].to_numpy(),
                cost,
            )
            return pa.table({"machine": rows["machine"][:1], "weights": [weights]})

        training_df = sample_df.join(quotas_df, "lang").filter(
            F.col("rank") <= F.col("quota")
        )
        weights_df = training_df.groupBy("machine").applyInArrow(
            train_svm, "machine int, weights array<float>"
        )
        return weights_df.toArrow().sort_by("machine")["weights"].to_pylist()


def _extract_features(texts: Texts, bits: int) -> np.ndarray:
    """Return the square roots of each text's relative hashed byte-trigram frequencies.

    Column 0 is a constant for the intercept. Letters are lowercased, and all other ASCII characters separate words.
    """
    features = np.empty((len(texts), 1 << bits), np.float32)
    lowercased = pc.utf8_lower(
        binary_column(texts.data, texts.bounds).view(pa.string())
    )
    padded = Texts.of(pc.binary_join_element_wise("", lowercased, " ", " "))
    for rows, chunk in padded.slices(
        _COUNT_BATCH_SIZE, max(1, _COUNT_BATCH_SIZE >> bits)
    ):
        letters = np.pad(chunk.translated(_LETTERS), (0, 3))
        trigrams = np.ndarray(len(chunk.data), "<u4", letters, strides=(1,)) & 0xFFFFFF
        # Count only trigrams with a letter in the middle, so that none spans two words or two texts.
        buckets = (trigrams * 0x9E3779B1 >> (32 - bits)) * (letters[1:-2] != 0)
        buckets += np.repeat(
            np.arange(len(chunk), dtype=np.uint32) << bits, chunk.sizes
        )
        features[rows] = np.bincount(buckets, minlength=len(chunk) << bits).reshape(
            len(chunk), -1
        )
    features[:, 0] = 0
    features /= np.maximum(features.sum(axis=1, keepdims=True), 1)
    features[:, 0] = 0.01
    return np.sqrt(features, out=features)


def _unpack_features(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return Texts.of(features).data.view(np.float16).reshape(len(features), -1)


def _group_by_family(
    centroids: Mapping[str, np.ndarray], family_of: Mapping[str, str]
) -> list[list[str]]:
    families = {}
    for lang in centroids:
        families.setdefault((lang in family_of, family_of.get(lang, lang)), []).append(
            lang
        )
    return sorted(families.values())


def _cluster_families(centroids: Mapping[str, np.ndarray]) -> list[list[str]]:
    """Cluster N languages into ceil(sqrt(N)) families using average linkage on cosine similarity."""
    families = [[lang] for lang in centroids]
    while len(families) > math.ceil(math.sqrt(len(centroids))):
        means = np.array(
            [
                np.mean([centroids[lang] for lang in family], axis=0)
                for family in families
            ]
        )
        pairs = np.triu_indices(len(families), 1)
        closest = (means @ means.T)[pairs].argmax()
        left, right = pairs[0][closest], pairs[1][closest]
        families[left] = sorted(families[left] + families.pop(right))
    return families


def _one_vs_one_pairs(
    families: Sequence[list[str]],
) -> list[tuple[list[str], list[str]]]:
    """Return the class pair for each SVM: all family pairs, then all language pairs within each family."""
    language_pairs = [
        ([left], [right])
        for family in families
        for left, right in combinations(family, 2)
    ]
    return [*combinations(families, 2), *language_pairs]


def _fit_linear_svm(features: np.ndarray, signs: np.ndarray, cost: float) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al. 2008)."""
    features *= signs[:, None]
    ridge = 1 / (2 * cost)
    hessian_diag = np.einsum("ij,ij->i", features, features) + ridge
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(features))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_SWEEPS):
        gradients = features @ weights - 1 + ridge * duals
        active_set = np.flatnonzero(
            np.where(duals > 0, np.abs(gradients), -gradients) > 0.01
        )
        if not len(active_set):
            return weights
        for row in rng.permutation(active_set):
            step = max(
                -duals[row],
                (1 - features[row] @ weights - ridge * duals[row]) / hessian_diag[row],
            )
            duals[row] += step
            weights += np.float32(step) * features[row]
    raise NotConvergedError(
        f"A language machine did not converge in {_MAX_SWEEPS} sweeps; lower its cost"
    )


def _predict(
    texts: Texts, families: list[list[str]], weights: np.ndarray, bits: int
) -> pa.StructArray:
    features = _extract_features(texts, bits)
    pair_counts = [math.comb(len(classes), 2) for classes in (families, *families)]
    family_weights, *lang_weights = np.split(weights, np.cumsum(pair_counts)[:-1])
    family_ids, scores = _vote(features @ family_weights.T, len(families))
    languages = np.empty(len(texts), object)
    for family_id in np.unique(family_ids):
        rows = np.flatnonzero(family_ids == family_id)
        lang_ids, confidence = _vote(
            features[rows] @ lang_weights[family_id].T, len(families[family_id])
        )
        languages[rows] = np.array(families[family_id], object)[lang_ids]
        scores[rows] *= confidence
    family_names = pa.array(["+".join(members) for members in families])
    return struct_column(
        lang_pred=pa.array(languages, pa.string()),
        family=family_names.take(family_ids),
        score=scores,
    )


def _vote(decisions: np.ndarray, num_classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's class with the most one-vs-one votes, and a confidence based on its smallest margin."""
    margins = np.zeros((len(decisions), num_classes, num_classes))
    margins[:, *np.triu_indices(num_classes, 1)] = decisions
    margins -= margins.swapaxes(1, 2).copy()
    best = ((margins > 0).sum(axis=2) + np.tanh(margins.mean(axis=2)) / 2).argmax(
        axis=1
    )
    best_margins = np.where(
        np.arange(num_classes) == best[:, None],
        np.inf,
        margins[np.arange(len(margins)), best],
    )
    return best, (1 + np.tanh(_CONFIDENCE_SLOPE * best_margins.min(axis=1) / 2)) / 2
