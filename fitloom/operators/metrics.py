"""Evaluation metrics for a DataFrame of labels and predictions.

Group with `by` columns to evaluate all models, folds or thresholds in a single aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.columns import column, columns, share
from fitloom.runtime.bounded import collect_distinct_values, collect_single_row

MAX_MODELS = 10_000

# Probabilities are clipped to this minimum before taking the logarithm.
MIN_PROBABILITY = 1e-15


def regression_metrics(
    df: DataFrame,
    label_col: str = "label",
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `n_rows`, `mse`, `rmse`, `mae` and `r2`. For a constant label, `r2` is null."""
    error = column(prediction_col).cast("double") - column(label_col)
    mse = F.avg(error * error)
    return df.groupBy(columns(by)).agg(
        F.count(column(label_col)).alias("n_rows"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        (1 - F.try_divide(mse, F.var_pop(column(label_col)))).alias("r2"),
    )


def accuracy(label_col: str = "label", prediction_col: str = "prediction") -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return F.avg((column(label_col) == column(prediction_col)).cast("double"))


def accuracies(df: DataFrame, label_col: str, *prediction_cols: str) -> DataFrame:
    """Return one row with `n_rows` and the accuracy of each prediction column, named after that column."""
    return df.agg(
        F.count("*").alias("n_rows"),
        *[accuracy(label_col, name).alias(name) for name in prediction_cols],
    )


def overall_accuracy(
    df: DataFrame, label_col: str = "label", prediction_col: str = "prediction"
) -> float | None:
    """Return the accuracy as a float, or None if the DataFrame is empty."""
    return collect_single_row(accuracies(df, label_col, prediction_col))[prediction_col]


def binary_metrics(
    df: DataFrame,
    label_col: str = "label",
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Return counts, accuracy, precision, recall, F1 and accuracy on negatives, with 1 as the positive class."""
    is_positive = column(label_col) == 1
    is_predicted_positive = column(prediction_col) == 1
    is_correct = column(label_col) == column(prediction_col)

    def sum_weights(condition: Column) -> Column:
        return F.sum(
            F.when(condition, column(weight_col) if weight_col else 1).otherwise(0)
        )

    true_positives = sum_weights(is_positive & is_predicted_positive)
    return df.groupBy(columns(by)).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_predicted_positive).alias("n_flagged"),
        F.count_if(is_correct).alias("n_correct"),
        share(sum_weights(is_correct), sum_weights(F.lit(True))).alias("accuracy"),
        share(true_positives, sum_weights(is_predicted_positive)).alias(
            "precision_score"
        ),
        share(true_positives, sum_weights(is_positive)).alias("recall_score"),
        share(
            2 * true_positives,
            sum_weights(is_predicted_positive) + sum_weights(is_positive),
        ).alias("f1_score"),
        share(sum_weights(~is_positive & is_correct), sum_weights(~is_positive)).alias(
            "negative_accuracy"
        ),
    )


def threshold_sweep(
    df: DataFrame,
    label_col: str,
    probability_col: str,
    thresholds: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `binary_metrics` per `threshold`, predicting positive when the probability is strictly above it."""
    exploded_df = df.select(
        *columns([*by, label_col, probability_col]),
        F.explode(F.lit(list(thresholds))).alias("threshold"),
    )
    predictions_df = exploded_df.withColumn(
        "_flagged", (column(probability_col) > F.col("threshold")).cast("int")
    )
    return binary_metrics(predictions_df, label_col, "_flagged", [*by, "threshold"])


def confusion_matrix(
    df: DataFrame,
    classes: Sequence,
    label_col: str = "label",
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `n_rows` for every (`actual`, `predicted`) pair of the given classes, including zero counts."""
    cell_key = F.struct("actual", "predicted")
    entry = F.when(
        F.col("actual").isin(*classes) & F.col("predicted").isin(*classes),
        F.struct(cell_key, "n_rows"),
    )
    counts_df = _confusion_counts(df, label_col, prediction_col, by)
    matrices_df = counts_df.groupBy(columns(by)).agg(
        F.map_from_entries(F.collect_list(entry)).alias("_cells")
    )
    exploded_classes = F.explode(F.lit(list(classes)))
    grid_df = matrices_df.withColumn("actual", exploded_classes).withColumn(
        "predicted", exploded_classes
    )
    return grid_df.withColumn(
        "n_rows", F.zeroifnull(F.try_element_at("_cells", cell_key))
    ).drop("_cells")


def classification_report(
    df: DataFrame,
    label_col: str = "label",
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return support, precision, recall and F1 per `scope`: each observed class, `macro` and `weighted`."""
    counts_df = _confusion_counts(df, label_col, prediction_col, by).withColumn(
        "scope", F.explode(F.array_distinct(F.array("actual", "predicted")))
    )
    is_actual = F.col("scope") == F.col("actual")
    is_predicted = F.col("scope") == F.col("predicted")
    support, predicted_positives, true_positives = (
        F.sum(F.when(condition, F.col("n_rows")).otherwise(0))
        for condition in (is_actual, is_predicted, is_actual & is_predicted)
    )
    scores = {
        "precision_score": share(true_positives, predicted_positives),
        "recall_score": share(true_positives, support),
        "f1_score": share(2 * true_positives, predicted_positives + support),
    }
    per_class_df = counts_df.groupBy(*columns(by), "scope").agg(
        support.alias("support"), *[score.alias(name) for name, score in scores.items()]
    )
    scopes = F.explode(
        F.array(F.col("scope").cast("string"), F.lit("macro"), F.lit("weighted"))
    )
    weight = F.when(F.col("scope") == "weighted", F.col("support")).otherwise(1)
    means = [
        share(F.sum(F.col(name) * weight), F.sum(weight)).alias(name) for name in scores
    ]
    scoped_df = per_class_df.withColumn("scope", scopes)
    return scoped_df.groupBy(*columns(by), "scope").agg(
        F.sum("support").alias("support"), *means
    )


def accuracy_by_class(
    df: DataFrame,
    label_col: str = "label",
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `n_rows`, `n_correct` and `accuracy` per true class."""
    return df.groupBy(*columns(by), column(label_col)).agg(
        F.count("*").alias("n_rows"),
        F.count_if(column(label_col) == column(prediction_col)).alias("n_correct"),
        accuracy(label_col, prediction_col).alias("accuracy"),
    )


def cross_entropy(label: Column, probabilities: Column) -> Column:
    """Return the per-row log loss from an array of class probabilities. Its mean is the model's log loss."""
    return -F.log(F.greatest(F.get(probabilities, label), F.lit(MIN_PROBABILITY)))


def with_accuracy_gain(df: DataFrame) -> DataFrame:
    """Add `gain` and `gain_pct`, the absolute and percentage improvement of `accuracy` over `baseline_accuracy`."""
    gain = F.col("accuracy") - F.col("baseline_accuracy")
    return df.withColumns(
        {"gain": gain, "gain_pct": F.try_divide(100 * gain, "baseline_accuracy")}
    )


def compare_models(outcomes_df: DataFrame, key_col: str) -> DataFrame:
    """Return accuracy and mean loss for each ordered pair of models, over the rows that both scored.

    `outcomes_df` has one row per key and `model`, with `is_correct` and `loss`. Rows are pre-aggregated
    by `panel`, the set of models that scored them, so pairs are generated per panel rather than per row.
    """
    collect_distinct_values(outcomes_df, "model", MAX_MODELS)
    model_set = F.sort_array(
        F.collect_list("model").over(Window.partitionBy(column(key_col)))
    )
    totals_df = (
        outcomes_df.withColumn("panel", model_set)
        .groupBy("panel", "model")
        .agg(
            F.count("*").alias("n"),
            F.count_if("is_correct").alias("correct"),
            F.sum("loss").alias("loss"),
        )
    )
    pairs_df = totals_df.withColumn("baseline", F.explode("panel")).filter(
        F.col("model") != F.col("baseline")
    )
    metrics_df = pairs_df.groupBy("model", "baseline").agg(
        F.sum("n").alias("n_rows"),
        (F.sum("correct") / F.sum("n")).alias("accuracy"),
        (F.sum("loss") / F.sum("n")).alias("mean_loss"),
    )
    baseline_df = metrics_df.toDF(
        "baseline", "model", "n_rows", "baseline_accuracy", "baseline_mean_loss"
    )
    return with_accuracy_gain(
        metrics_df.join(baseline_df, ["model", "baseline", "n_rows"])
    )


def _confusion_counts(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str]
) -> DataFrame:
    grouped = df.groupBy(
        *columns(by),
        column(label_col).alias("actual"),
        column(prediction_col).alias("predicted"),
    )
    return grouped.agg(F.count("*").alias("n_rows"))
