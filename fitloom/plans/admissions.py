"""University admissions jobs: CSV ingestion and prediction of the chance of admission."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.models.least_squares import LeastSquares
from fitloom.neural.architectures import Input, dense_network
from fitloom.neural.options import Optimizer, Training
from fitloom.neural.training import Shards
from fitloom.operators.metrics import regression_metrics
from fitloom.operators.profiling import box_plot_stats
from fitloom.operators.projection import assemble_features
from fitloom.operators.scaling import MinMaxScaler, StandardScaler
from fitloom.operators.splitting import part, train_test_split
from fitloom.plans.catalog import job
from fitloom.runtime.bounded import collect_single_row
from fitloom.sources.lines import ParseResult, parse_numeric_csv, read_line_source
from fitloom.sources.outputs import JobOutput

KEY = ("file_id", "line_no")
FEATURES = (
    "gre_score",
    "toefl_score",
    "university_rating",
    "sop",
    "lor",
    "cgpa",
    "research",
)
LABEL = "chance_of_admit"

# Field names match the CSV header, including the trailing space in two of them.
FILE_SCHEMA = (
    "`Serial No.` int, `GRE Score` int, `TOEFL Score` int, `University Rating` int, SOP double, "
    "`LOR ` double, CGPA double, Research int, `Chance of Admit ` double"
)


def ingest_applicants(lines_df: DataFrame, output: JobOutput) -> ParseResult:
    """Parse numbered CSV lines and write the `records` and `rejects` tables."""
    parsed = parse_numeric_csv(lines_df, StructType.fromDDL(FILE_SCHEMA))
    return ParseResult(
        output.table("records", parsed.records), output.table("rejects", parsed.rejects)
    )


@job
def admissions_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest applicants into a typed table, and write malformed lines with their rejection reason.

    Reads the `admission_lines` table, falling back to the text files in `admissions/`.
    """
    lines_df = read_line_source(spark, data_dir, "admission_lines", "admissions")
    return ingest_applicants(lines_df, JobOutput(spark, output_dir)).records


@job
def box_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics for each applicant feature."""
    stats_df = box_plot_stats(
        admissions_csv_ingest(spark, data_dir, output_dir), FEATURES
    )
    return stats_df.withColumnRenamed("column_name", "feature")


@job
def admissions_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress the chance of admission on min-max scaled features, and return the coefficients and test metrics."""
    output = JobOutput(spark, output_dir)
    features_df = assemble_features(
        admissions_csv_ingest(spark, data_dir, output.folder), FEATURES
    )
    split_df = train_test_split(
        MinMaxScaler().fit(features_df).transform(features_df),
        KEY,
        test_size=0.2,
        seed=0,
    )
    model = LeastSquares(label=LABEL).fit(part(split_df, "train"))
    pred_df = output.table(
        "predictions",
        model.transform(part(split_df, "test")).select(*KEY, LABEL, "prediction"),
    )
    metrics = collect_single_row(regression_metrics(pred_df, LABEL))
    return model.coefficient_table(spark, FEATURES).select(
        "*",
        F.lit(metrics["n_rows"]).cast("bigint").alias("n_test"),
        *[F.lit(metrics[name]).alias(name) for name in ("mae", "mse", "rmse")],
    )


@job
def admissions_network_vs_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare predictions from a small neural network and a linear regression on the same test set."""
    output = JobOutput(spark, output_dir)
    features_df = assemble_features(
        admissions_csv_ingest(spark, data_dir, output.folder), FEATURES
    )
    split_df = train_test_split(
        features_df.withColumnRenamed(LABEL, "actual"), KEY, test_size=0.2, seed=42
    )
    scaled_df = StandardScaler().fit(part(split_df, "train")).transform(split_df)
    train_df = part(scaled_df, "train")
    test_df = part(scaled_df, "test")
    linear = LeastSquares(label="actual", output="linear_prediction").fit(train_df)
    architecture = dense_network(
        Input((len(FEATURES),)), [100], 1, "squared_error", slope=0.01
    )
    with Shards(train_df, test_df, KEY, batch_size=32, label="actual") as shards:
        run = shards.train(
            architecture, Training(20, Optimizer("sgd", 0.01, momentum=0.5))
        )
    network = replace(run.network, output="network_prediction")
    pred_cols = [linear.output, network.output]
    pred_df = output.table(
        "predictions",
        network.transform(linear.transform(test_df)).select(*KEY, "actual", *pred_cols),
    )
    long_df = pred_df.unpivot("actual", pred_cols, "model", "prediction")
    output.report(
        training_curves=run.log(spark),
        test_errors=regression_metrics(long_df, "actual", by=["model"]),
    )
    return pred_df
