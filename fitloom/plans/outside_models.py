"""Evaluation and ensembling of external classifiers from their predicted class probabilities."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.models.logistic import SoftmaxRegression
from fitloom.operators.metrics import (
    accuracy,
    classification_report,
    compare_models,
    confusion_matrix,
    cross_entropy,
)
from fitloom.operators.splitting import part, train_test_split
from fitloom.operators.voting import (
    align_predictions,
    stacked_features,
    get_valid_scores,
    vote,
)
from fitloom.plans.catalog import job
from fitloom.runtime.bounded import create_local_df
from fitloom.runtime.storage import materialize
from fitloom.sources.images import NUM_CLASSES
from fitloom.sources.outputs import JobOutput
from fitloom.sources.tables import read_table

KEY = "image_id"


def read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated scores of labelled images, joined with their `label`."""
    labels_df = (
        read_table(spark, data_dir, "images")
        .select(KEY, "label")
        .filter(F.col("label").isNotNull())
    )
    return get_valid_scores(
        read_table(spark, data_dir, "model_scores"), KEY, NUM_CLASSES
    ).join(labels_df, KEY)


@job
def ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the models' scores for each image by hard and soft voting."""
    return vote(read_table(spark, data_dir, "model_scores"), KEY, NUM_CLASSES)


@job
def ensemble_stacking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a stacking meta-model on the scores of labelled images, and return predictions for every scored image."""
    output = JobOutput(spark, output_dir)
    scores_df = read_table(spark, data_dir, "model_scores")
    features_df, model_names = stacked_features(scores_df, KEY, NUM_CLASSES)
    labels_df = (
        read_table(spark, data_dir, "images")
        .select(KEY, "label")
        .filter(F.col("label").between(0, NUM_CLASSES - 1))
    )
    joined_df = materialize(features_df.join(labels_df, KEY, "left"))
    labelled_df = train_test_split(
        joined_df.dropna(subset="label"), [KEY], test_size=0.2, seed=0
    )
    split_df = labelled_df.unionByName(
        joined_df.filter(F.isnull("label")).withColumn("split", F.lit("unlabelled"))
    )
    meta_model = SoftmaxRegression(tolerance=1e-12, output="predicted").fit(
        part(labelled_df, "train")
    )
    prob_by_class = F.map_from_arrays(F.lit(meta_model.classes), "probabilities")
    probs = F.array(
        *[
            F.zeroifnull(F.try_element_at(prob_by_class, F.lit(label)))
            for label in range(NUM_CLASSES)
        ]
    )
    stacked_df = meta_model.transform(split_df).select(
        KEY, "label", "split", probs.alias("probabilities"), "predicted"
    )
    pred_df = output.table("predictions", stacked_df)

    weight_rows = [
        (*feature, label, weight)
        for label, coefficients in zip(meta_model.classes, meta_model.weights)
        for feature, weight in zip(
            product(model_names, range(NUM_CLASSES)), coefficients
        )
    ]
    test_df = part(pred_df, "test")
    base_scores_df = get_valid_scores(scores_df, KEY, NUM_CLASSES).join(
        test_df.select(KEY, "label"), KEY
    )
    metric_exprs = F.count("*").alias("n_test"), accuracy("label", "predicted").alias(
        "accuracy"
    )
    output.report(
        weights=create_local_df(
            spark,
            weight_rows,
            "model string, scored_class int, label int, weight double",
        ),
        test_accuracy=test_df.agg(*metric_exprs),
        test_accuracy_per_model=base_scores_df.groupBy("model").agg(*metric_exprs),
    )
    return pred_df


@job
def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each model's predictions with the test image labels, showing missing scores and labels."""
    labels_df = read_table(spark, data_dir, "images").selectExpr(
        KEY, "label AS actual", "split = 'test' AS is_due"
    )
    return align_predictions(
        read_table(spark, data_dir, "model_scores"), labels_df, KEY, NUM_CLASSES
    )


@job
def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of each model."""
    counts_df = confusion_matrix(
        read_labelled_scores(spark, data_dir),
        range(NUM_CLASSES),
        "label",
        "predicted",
        by=["model"],
    )
    return counts_df.withColumnRenamed("n_rows", "n_images")


@job
def class_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class and average precision, recall and F1."""
    return classification_report(
        read_labelled_scores(spark, data_dir), "label", "predicted", by=["model"]
    )


@job
def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models by accuracy and cross-entropy on the images that both scored."""
    outcomes_df = read_labelled_scores(spark, data_dir).select(
        KEY,
        "model",
        (F.col("label") == F.col("predicted")).alias("is_correct"),
        cross_entropy(F.col("label"), F.col("probabilities")).alias("loss"),
    )
    metric_cols = [
        "accuracy",
        "baseline_accuracy",
        "gain",
        "gain_pct",
        "mean_loss",
        "baseline_mean_loss",
    ]
    comparison_df = compare_models(materialize(outcomes_df), KEY)
    return comparison_df.select(
        "model", "baseline", F.col("n_rows").alias("n_images"), *metric_cols
    )
