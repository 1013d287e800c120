"""Jobs that analyse the batch-level logs of past training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.columns import round_for_comparison
from fitloom.operators.ranking import mark_best
from fitloom.operators.run_logs import early_stopping, epoch_metrics, learning_curves
from fitloom.plans.catalog import job
from fitloom.sources.outputs import JobOutput
from fitloom.sources.tables import read_table

RUN_KEY = ["search_id", "run_id"]


@job
def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running loss within each epoch, and per-epoch loss and accuracy, from the training log."""
    return learning_curves(read_table(spark, data_dir, "training_log"))


@job
def early_stopping_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each run's early stopping point and best epoch, and the best run of each hyperparameter search."""
    output = JobOutput(spark, output_dir)
    log = read_table(spark, data_dir, "training_log")
    val_metrics = epoch_metrics(
        log.filter(F.col("phase") == "val"), by=[*RUN_KEY, "epoch"]
    )
    stops = early_stopping(
        val_metrics, RUN_KEY, "mean_loss", patience=10, min_delta=1e-9
    )
    runs = (
        log.select(RUN_KEY)
        .distinct()
        .join(stops, RUN_KEY, "left")
        .withColumnRenamed("best_value", "best_val_loss")
    )
    results = output.table(
        "runs",
        mark_best(
            runs,
            round_for_comparison(F.col("best_val_loss")),
            F.col("run_id"),
            ["search_id"],
        ),
    )
    output.table(
        "winning_settings",
        log.select(*RUN_KEY, "params")
        .distinct()
        .join(results.filter("is_best"), RUN_KEY),
    )
    return results
