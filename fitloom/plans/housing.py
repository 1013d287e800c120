"""Housing district jobs: ingestion of two-line records and regularized price regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.vectors import class_index
from fitloom.models.least_squares import RowFactor, factorize_groups
from fitloom.models.selection import Trial, best_trial
from fitloom.operators.splitting import train_val_test_split
from fitloom.plans.catalog import job
from fitloom.runtime.bounded import create_local_df
from fitloom.sources.lines import ParseResult, parse_wrapped_records, read_line_source
from fitloom.sources.outputs import JobOutput

KEY = ("file_id", "record_no")
PREAMBLE_LINES = 22
TOKENS_PER_LINE = (11, 3)

# Regularization strengths for the validation-set search and for the regularization path.
SEARCH_ALPHAS = {
    "lasso": (0.3, 0.5, 1, 1.1, 1.2, 1.3, 1.5, 2, 2.2, 2.5),
    "ridge": (50, 200, 300, 350, 400, 500, 600, 700, 1000, 1200),
}
REGULARIZATION_PATH_ALPHAS = {
    "lasso": (1, 1.1, 1.2, 1.3, 1.5, 2, 2.2, 2.5, 3, 5),
    "ridge": (1, 100, 200, 300, 350, 400, 500, 600, 700, 1000, 1200, 2000, 3000),
}


def ingest_districts(lines_df: DataFrame, output: JobOutput) -> ParseResult:
    """Parse numbered lines and write the `records` and `rejects` tables."""
    n_features = sum(TOKENS_PER_LINE) - 1
    parsed = parse_wrapped_records(lines_df, PREAMBLE_LINES, TOKENS_PER_LINE)
    value_cols = [
        F.slice("numbers", 1, n_features).alias("features"),
        F.get("numbers", n_features).alias("price"),
    ]
    records_df = parsed.records.select(*KEY, *value_cols)
    return ParseResult(
        output.table("records", records_df), output.table("rejects", parsed.rejects)
    )


@job
def housing_records_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each district's features and price, and write the lines of malformed records with their rejection reason.

    Reads the `housing_lines` table, falling back to the text files in `housing/`.
    """
    lines_df = read_line_source(spark, data_dir, "housing_lines", "housing")
    return ingest_districts(lines_df, JobOutput(spark, output_dir)).records


@job
def housing_alpha_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune alpha for lasso and ridge on a validation set, and evaluate the best of each on the test set."""
    factors = _split_factors(housing_records_ingest(spark, data_dir, output_dir))
    rows = []
    for penalty, alphas in SEARCH_ALPHAS.items():
        models = [factors["train"].fit(penalty, alpha) for alpha in alphas]
        trials = [
            Trial({"alpha": alpha}, [factors["val"].mse(model)])
            for alpha, model in zip(alphas, models)
        ]
        for alpha, model, trial in zip(alphas, models, trials):
            is_best = trial is best_trial(trials, lowest=True)
            rows.append(
                (
                    penalty,
                    alpha,
                    trial.mean,
                    is_best,
                    factors["test"].mse(model) if is_best else None,
                )
            )
    return create_local_df(
        spark,
        rows,
        "model string, alpha double, val_mse double, is_best boolean, test_mse double",
    )


@job
def housing_regularization_path(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the lasso and ridge regularization paths, showing how coefficients shrink as alpha increases."""
    train_factor = _split_factors(housing_records_ingest(spark, data_dir, output_dir))[
        "train"
    ]
    rows = []
    for penalty, alphas in REGULARIZATION_PATH_ALPHAS.items():
        for alpha in alphas:
            weights = train_factor.fit(penalty, alpha).coefficients
            rows += [
                (penalty, alpha, index, weight, sum(map(abs, weights)))
                for index, weight in enumerate(weights)
            ]
    return create_local_df(
        spark,
        rows,
        "model string, alpha double, feature_index int, coefficient double, l1_norm double",
    )


def _split_factors(records_df: DataFrame) -> dict[str, RowFactor]:
    """Split the records 70/10/20 and compute each split's sufficient statistics for fitting and scoring in one pass."""
    split_names = ("train", "val", "test")
    split_df = train_val_test_split(
        records_df, KEY, test_size=0.2, val_size=0.125, seed=123
    )
    factors = factorize_groups(
        split_df, "features", "price", class_index(F.col("split"), split_names)
    )
    if len(factors) < len(split_names):
        raise ValueError(
            "There are too few records for a training, a validation and a test set"
        )
    return dict(zip(split_names, factors.values()))
