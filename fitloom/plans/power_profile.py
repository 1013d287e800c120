"""Data profiling jobs for the raw hourly power feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.calendar import (
    parse_local_time,
    season,
    sun_altitude,
    utc_date,
    utc_hour,
)
from fitloom.operators.correlation import spearman_table
from fitloom.operators.profiling import (
    approximate_quartiles,
    describe,
    first_values,
    profile_columns,
)
from fitloom.operators.projection import filter_incomplete_rows
from fitloom.plans.catalog import job
from fitloom.sources.schemas import ACTUAL_MEASURES, POWER_MEASURES
from fitloom.sources.tables import read_table


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the missing and non-missing value counts for each column of the feed."""
    return profile_columns(read_table(spark, data_dir, "power_readings"))


@job
def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each measure per country, with exact quartiles."""
    summary = describe(
        read_table(spark, data_dir, "power_readings"), POWER_MEASURES, by=["country"]
    )
    return summary.withColumnRenamed("column_name", "measure")


@job
def measure_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's quartiles in a single scan, with at most 0.1% rank error."""
    summary = approximate_quartiles(
        read_table(spark, data_dir, "power_readings"), POWER_MEASURES
    )
    return summary.withColumnRenamed("column_name", "measure")


@job
def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations of the actual measures, which also capture nonlinear monotonic relationships."""
    matrix = spearman_table(
        read_table(spark, data_dir, "power_readings"), ACTUAL_MEASURES
    )
    return matrix.withColumnsRenamed({"column_a": "measure_a", "column_b": "measure_b"})


@job
def power_gap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that are missing any actual measure, with the names of the missing measures."""
    gaps = filter_incomplete_rows(
        read_table(spark, data_dir, "power_readings"),
        ACTUAL_MEASURES,
        "missing_measures",
    )
    is_empty = F.size("missing_measures") == len(ACTUAL_MEASURES)
    return gaps.select(
        "area_id",
        "country",
        "utc_timestamp",
        "missing_measures",
        is_empty.alias("is_empty"),
    )


@job
def calendar_sun_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reading's local time, and add its UTC calendar fields, season and sun altitude."""
    timestamp = F.col("utc_timestamp")
    readings = read_table(spark, data_dir, "power_readings").select(
        "area_id",
        timestamp,
        parse_local_time(F.col("cet_cest_timestamp")).alias("parsed_timestamp"),
        utc_date(timestamp).alias("utc_date"),
        F.month(utc_date(timestamp)).alias("utc_month"),
        utc_hour(timestamp).alias("utc_hour"),
        season(utc_date(timestamp)).alias("season"),
        sun_altitude(timestamp, F.col("latitude"), F.col("longitude")).alias(
            "sun_altitude"
        ),
    )
    return readings.withColumn("is_night", F.col("sun_altitude") < 0)


@job
def daily_first_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first reported load, solar and wind values per area and UTC day."""
    aliases = {
        "load_actual": "first_load",
        "solar_generation_actual": "first_solar",
        "wind_generation_actual": "first_wind",
    }
    readings = read_table(spark, data_dir, "power_readings").withColumn(
        "utc_date", utc_date(F.col("utc_timestamp"))
    )
    return first_values(
        readings, list(aliases), ["area_id", "utc_date"], "utc_timestamp"
    ).withColumnsRenamed(aliases)
