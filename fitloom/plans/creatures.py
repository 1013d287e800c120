"""Creature dataset jobs: category profiling, feature engineering and hyperparameter tuning of three classifiers."""

import json

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.models.bayes import GaussianBayes
from fitloom.models.knn import NearestNeighbours
from fitloom.models.labels import MAX_CLASSES
from fitloom.models.logistic import LogisticRegression
from fitloom.models.resumable import SearchSpace, run_search
from fitloom.models.selection import Trial, best_trial, copy_with_settings, grid
from fitloom.operators.encoding import (
    OneHotEncoder,
    OrdinalEncoder,
    PolynomialTerms,
    feature_name_table,
)
from fitloom.operators.imputation import Imputer
from fitloom.operators.metrics import accuracy, binary_metrics
from fitloom.operators.profiling import class_balance, value_counts
from fitloom.operators.projection import (
    assemble_features,
    drop_columns,
    require_columns,
)
from fitloom.operators.scaling import StandardScaler
from fitloom.operators.splitting import (
    assign_folds,
    halved_holdout_split,
    part,
    train_test_split,
)
from fitloom.plans.catalog import job
from fitloom.runtime.bounded import (
    collect_bounded,
    join_local,
    create_local_df,
    collect_single_row,
)
from fitloom.runtime.concurrency import run_concurrently
from fitloom.runtime.storage import exists, materialize, unique_name
from fitloom.sources.outputs import JobOutput
from fitloom.sources.tables import read_table

KEY = "creature_id"
LABEL = "is_legendary"
FILL_STRATEGIES = {"height_m": "mean", "weight_kg": "mean", "percentage_male": "median"}
NUMERIC = (
    "hp",
    "attack",
    "defense",
    "sp_attack",
    "sp_defense",
    "speed",
    *FILL_STRATEGIES,
)
FOLDS = 8
PENALTY_GRID = grid(cost=[0.01, 0.1, 1, 10, 100, 1000], l1_ratio=[1, 0])
DISTANCES = ("euclidean", "manhattan")
NEIGHBOUR_COUNTS = range(2, 20)
SMOOTHING_GRID = grid(smoothing=[10.0**exponent for exponent in range(-9, 1)])

_METRICS = ("accuracy", "precision_score", "recall_score", "f1_score")


def prepare_creatures(creatures_df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return imputed, one-hot encoded and standardized features with a stratified 80/20 split, and their names."""
    require_columns(creatures_df, [LABEL])
    selected_df = drop_columns(creatures_df, "name", "classification")
    imputed_df = (
        Imputer(FILL_STRATEGIES).fit(selected_df).transform(selected_df).dropna()
    )
    encoder = OneHotEncoder(["type1"]).fit(imputed_df)
    split_df = train_test_split(
        imputed_df, [KEY], test_size=0.2, seed=42, stratify=[LABEL]
    )
    features_df = assemble_features(encoder.transform(split_df), [*NUMERIC, "type1"])
    scaled_df = StandardScaler().fit(part(features_df, "train")).transform(features_df)
    return scaled_df.select(KEY, "split", LABEL, "features"), [
        *NUMERIC,
        *encoder.names(),
    ]


@job
def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the string columns and the label, most frequent first."""
    return value_counts(
        read_table(spark, data_dir, "creatures"),
        ["name", "classification", "type1", LABEL],
    )


@job
def ordinal_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode type and classification in sorted order, save the encoders, and decode the type again."""
    output = JobOutput(spark, output_dir)
    creatures_df = read_table(spark, data_dir, "creatures")
    encoders = [
        OrdinalEncoder(name, f"{name}_code") for name in ("type1", "classification")
    ]
    type_model, classification_model = run_concurrently(
        spark, lambda encoder: encoder.fit(creatures_df), encoders
    )
    output.save(type1=type_model, classification=classification_model)
    decoded_df = type_model.decode(
        classification_model.transform(type_model.transform(creatures_df)),
        "decoded_type1",
    )
    return decoded_df.select(KEY, "type1_code", "classification_code", "decoded_type1")


@job
def polynomial_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate polynomial features of height, weight and speed up to degree 3."""
    expansion = PolynomialTerms(["height_m", "weight_kg", "speed"], degree=3)
    JobOutput(spark, output_dir).report(
        term_names=feature_name_table(spark, expansion.names())
    )
    return expansion.transform(read_table(spark, data_dir, "creatures")).select(
        KEY, "terms"
    )


@job
def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Randomly split the labelled creatures 70/15/15, stratified by label."""
    labelled_df = read_table(spark, data_dir, "creatures").select(KEY, LABEL).dropna()
    split_df = halved_holdout_split(
        labelled_df, [KEY], holdout_size=0.3, seed=42, stratify=[LABEL]
    )
    JobOutput(spark, output_dir).report(class_balance=class_balance(split_df, LABEL))
    counts = [
        list(row.values())
        for row in collect_bounded(
            labelled_df.groupBy(LABEL).count(), MAX_CLASSES, "classes"
        )
    ]
    with_counts_df = join_local(
        split_df, [LABEL], counts, StructType.fromDDL("class_rows bigint")
    )
    return with_counts_df.select(KEY, LABEL, "class_rows", "split")


@job
def creature_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the train and test sets for predicting whether a creature is legendary."""
    output = JobOutput(spark, output_dir)
    prepared_df, names = prepare_creatures(read_table(spark, data_dir, "creatures"))
    stored_df = output.table("dataset", prepared_df, partition_by=["split"])
    output.report(
        feature_names=feature_name_table(spark, names),
        class_balance=class_balance(stored_df, LABEL),
    )
    return stored_df


@job
def creature_tuned_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune logistic regression, k-NN and naive Bayes on the same folds, and score the best of each on the test set."""
    prepared_df = creature_prepare(spark, data_dir, output_dir)
    train_df = part(prepared_df, "train")
    test_df = part(prepared_df, "test")
    folded = assign_folds(train_df, KEY, FOLDS, stratify=[LABEL])
    search_fns = {
        "logistic": _search_logistic,
        "knn": _search_neighbours,
        "bayes": _search_bayes,
    }

    def tune_and_evaluate(family: str) -> tuple:
        estimator, trials = search_fns[family](folded)
        best = best_trial(trials)
        metrics = collect_single_row(
            binary_metrics(
                copy_with_settings(estimator, best.settings)
                .fit(train_df)
                .transform(test_df),
                LABEL,
            )
        )
        return (
            family,
            len(trials),
            best.mean,
            json.dumps(best.settings),
            metrics["n_rows"],
            *map(metrics.get, _METRICS),
        )

    metrics_ddl = ", ".join(f"{name} double" for name in _METRICS)
    schema = f"model string, n_candidates int, cv_accuracy double, best_params string, n_test bigint, {metrics_ddl}"
    return create_local_df(
        spark, run_concurrently(spark, tune_and_evaluate, search_fns), schema
    )


@job
def resumable_model_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid-search the three classifiers in two runs that share only a trial store, and return all trials.

    The first run stops after half of the trials. After the second, each family's best model is refitted and saved.
    Trials are persisted under `trials` in the output directory, so an interrupted job resumes given the same directory.
    """
    output = JobOutput(spark, output_dir)
    prepared_df, _ = prepare_creatures(read_table(spark, data_dir, "creatures"))
    folded = materialize(
        assign_folds(part(prepared_df, "train"), KEY, FOLDS, stratify=[LABEL])
    )
    search_spaces = classifier_families()
    first_run_trials = (
        FOLDS * sum(len(space.candidates) for space in search_spaces.values()) // 2
    )
    for max_trials in (first_run_trials, None):
        search = run_search(
            folded,
            search_spaces,
            accuracy(LABEL),
            output.path("trials"),
            max_trials=max_trials,
        )

    best_by_family = dict(
        zip(search_spaces, run_concurrently(spark, search.refit, search_spaces))
    )
    rows = [
        (family, json.dumps(best.settings), best.mean)
        for family, (_, best) in best_by_family.items()
    ]
    best_output = output.section(
        unique_name("best") if exists(spark, output.path("best")) else "best"
    )
    best_output.save(**{family: model for family, (model, _) in best_by_family.items()})
    best_output.report(
        candidates=create_local_df(
            spark, rows, "model string, settings string, cv_accuracy double"
        )
    )

    settings_ddl = "cost double, l1_ratio int, k int, metric string, smoothing double"
    trials_df = (
        search.table()
        .withColumn("settings", F.from_json("settings", settings_ddl))
        .select("*", "settings.*")
    )
    penalty = F.when(F.col("l1_ratio") == 1, "l1").when(F.col("l1_ratio") == 0, "l2")
    return trials_df.select(
        "model",
        "candidate",
        "fold",
        F.coalesce("cost", "k", "smoothing").alias("setting"),
        F.coalesce(penalty, "metric", F.lit("gaussian")).alias("variant"),
        "n_rows",
        F.col("score").alias("accuracy"),
        F.col("run").alias("finished_in"),
    )


def classifier_families() -> dict[str, SearchSpace]:
    """Return the search space of each classifier, with candidates in ascending hyperparameter order."""
    logistic = LogisticRegression(label=LABEL)
    bayes = GaussianBayes(label=LABEL)
    knn = NearestNeighbours(KEY, weighting="distance", label=LABEL)
    return {
        "logistic": SearchSpace(
            logistic,
            PENALTY_GRID,
            lambda df, candidates: logistic.cross_validate(df, FOLDS, candidates),
        ),
        "knn": SearchSpace(
            knn, grid(k=NEIGHBOUR_COUNTS, metric=DISTANCES), knn.cross_validate_each
        ),
        "bayes": SearchSpace(bayes, SMOOTHING_GRID, bayes.cross_validate),
    }


def _search_logistic(folded: DataFrame) -> tuple[Estimator, list[Trial]]:
    estimator = LogisticRegression(label=LABEL)
    return estimator, estimator.cross_validate(folded, FOLDS, PENALTY_GRID)


def _search_neighbours(folded: DataFrame) -> tuple[Estimator, list[Trial]]:
    estimator = NearestNeighbours(KEY, label=LABEL)
    return estimator, estimator.cross_validate(
        folded, DISTANCES, NEIGHBOUR_COUNTS, ["distance"]
    )


def _search_bayes(folded: DataFrame) -> tuple[Estimator, list[Trial]]:
    estimator = GaussianBayes(label=LABEL)
    return estimator, estimator.cross_validate(folded, SMOOTHING_GRID)
