"""Align and ensemble the class probabilities predicted by multiple models for the same rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.columns import column, round_for_comparison
from fitloom.functions.vectors import argmax
from fitloom.operators.metrics import MAX_MODELS
from fitloom.operators.projection import join_on_row_key
from fitloom.runtime.bounded import collect_distinct_values


def get_valid_scores(scores_df: DataFrame, key: str, n_classes: int) -> DataFrame:
    """Return the distinct scores per key and `model` whose `probabilities` cover all classes, adding `predicted`."""
    valid_df = scores_df.filter(F.size("probabilities") == n_classes).select(
        column(key), "model", "probabilities"
    )
    return valid_df.distinct().withColumn("predicted", argmax(F.col("probabilities")))


def vote(scores_df: DataFrame, key: str, n_classes: int) -> DataFrame:
    """Compute the hard (majority) and soft (mean probability) vote per key. Ties go to the lowest class index."""
    votes_df = (
        get_valid_scores(scores_df, key, n_classes)
        .groupBy(column(key))
        .agg(
            F.count("*").cast("int").alias("n_models"),
            F.array(
                *[
                    F.count_if(F.col("predicted") == c).cast("int")
                    for c in range(n_classes)
                ]
            ).alias("votes"),
            F.array(
                *[F.avg(F.col("probabilities")[c]) for c in range(n_classes)]
            ).alias("_means"),
        )
    )
    label_exprs = {
        "hard_label": argmax(F.col("votes")),
        "soft_label": argmax(
            F.transform("_means", lambda mean: round_for_comparison(mean))
        ),
    }
    return (
        votes_df.withColumns(label_exprs)
        .withColumn("soft_probability", F.get("_means", "soft_label"))
        .drop("_means")
    )


def stacked_features(
    scores_df: DataFrame, key: str, n_classes: int
) -> tuple[DataFrame, list[str]]:
    """Concatenate all models' probabilities into `features` per key, and return the result with the model names.

    Missing predictions are filled with a uniform distribution.
    """
    valid_df = get_valid_scores(scores_df, key, n_classes)
    models = collect_distinct_values(valid_df, "model", MAX_MODELS)
    probs_by_model = F.map_from_entries(
        F.collect_list(F.struct("model", "probabilities"))
    ).alias("given")
    uniform_probs = F.lit([1 / n_classes] * n_classes)
    model_names = F.lit(models).cast("array<string>")
    filled_probs = F.transform(
        model_names,
        lambda model: F.ifnull(F.try_element_at("given", model), uniform_probs),
    )
    return (
        valid_df.groupBy(column(key))
        .agg(probs_by_model)
        .select(column(key), F.flatten(filled_probs).alias("features")),
        models,
    )


def align_predictions(
    scores_df: DataFrame, labels_df: DataFrame, key: str, n_classes: int
) -> DataFrame:
    """Return one row per model for each key that was scored or is due, with nulls for missing labels or predictions.

    `labels_df` contains the key, its `actual` label and an `is_due` flag for rows that should be scored.
    """
    models = collect_distinct_values(scores_df, "model", MAX_MODELS)
    probabilities = F.when(F.size("probabilities") == n_classes, F.col("probabilities"))
    prediction = F.struct(
        argmax(probabilities).alias("predicted"),
        F.array_max(probabilities).alias("confidence"),
    )
    predictions_df = scores_df.select(
        column(key), F.struct("model", prediction).alias("entry")
    ).distinct()
    grouped_df = predictions_df.groupBy(column(key)).agg(
        F.map_from_entries(F.collect_list("entry")).alias("verdicts")
    )
    joined_df = join_on_row_key(labels_df, grouped_df, key).filter(
        F.col("is_due") | F.col("verdicts").isNotNull()
    )
    model_prediction = F.try_element_at("verdicts", F.col("model"))
    return joined_df.withColumn(
        "model", F.explode(F.lit(models).cast("array<string>"))
    ).select(
        column(key),
        "model",
        "actual",
        model_prediction["predicted"].alias("predicted"),
        model_prediction["confidence"].alias("confidence"),
        (F.col("actual") == model_prediction["predicted"]).alias("is_correct"),
    )
