"""Streaming versions of the batch jobs, built from the same operators.

Each call processes the files that have arrived since the last call with the same `output_dir`. Late data
is always accepted, so there is no watermark and state is retained for every key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.vectors import softmax
from fitloom.operators.timeseries import daily_sequences
from fitloom.plans.catalog import job
from fitloom.plans.image_networks import stored_classifier
from fitloom.plans.power import DAY_KEY, clean_hours
from fitloom.sources.images import has_expected_shape
from fitloom.sources.outputs import JobOutput
from fitloom.sources.tables import stream_table
from fitloom.streaming.epochs import BLOCK_KEY, block_totals, epoch_metrics_from_blocks
from fitloom.streaming.sinks import append_stream, upsert_stream

# The wind component must be fitted on the full dataset, so the stream uses total wind generation instead.
_DAY_SERIES = {
    "load_mw": "load_actual",
    "solar_mw": "solar_generation_actual",
    "wind_mw": "wind_generation_actual",
}


@job
def stream_network_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming `digits28` image once with the stored network. Malformed images are kept but not scored."""
    digits = stream_table(spark, data_dir, "images").filter(
        F.col("dataset") == "digits28"
    )
    is_valid = has_expected_shape("digits28")
    validated = digits.select(
        "image_id",
        is_valid.alias("is_scored"),
        F.when(is_valid, F.col("pixels")).alias("pixels"),
    )
    prediction_cols = F.col("prediction").alias("predicted"), F.array_max(
        softmax(F.col("scores"))
    ).alias("confidence")
    scored = (
        stored_classifier(spark, data_dir)
        .with_scores(validated)
        .select("image_id", "is_scored", *prediction_cols)
    )
    return append_stream(scored, JobOutput(spark, output_dir), "predictions")


@job
def stream_daily_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert cleaned daily sequences. A late hourly reading can complete a day, and a duplicate can invalidate it."""
    hourly_readings = clean_hours(stream_table(spark, data_dir, "power_readings"))
    sequences = daily_sequences(
        hourly_readings, ["area_id"], "utc_timestamp", _DAY_SERIES
    )
    return upsert_stream(sequences, DAY_KEY, JobOutput(spark, output_dir), "days")


@job
def stream_epoch_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update loss and accuracy per run, epoch and phase from deduplicated log events."""
    totals = block_totals(stream_table(spark, data_dir, "training_log"))
    return epoch_metrics_from_blocks(
        upsert_stream(totals, BLOCK_KEY, JobOutput(spark, output_dir), "epochs")
    )
