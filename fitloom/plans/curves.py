"""Curve fitting with linear, polynomial and decision tree regression.

Each row of `curve_points` holds one training point and one unrelated test point.
"""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.models.least_squares import (
    Powers,
    RowFactor,
    cross_validate_degrees,
    factorize_groups,
)
from fitloom.models.selection import best_trial
from fitloom.operators.metrics import regression_metrics
from fitloom.operators.projection import assemble_features
from fitloom.operators.splitting import assign_folds
from fitloom.plans.catalog import job
from fitloom.runtime.bounded import collect_bounded, create_local_df, collect_single_row
from fitloom.runtime.concurrency import run_concurrently
from fitloom.sources.outputs import JobOutput
from fitloom.sources.tables import read_table
from fitloom.trees.forest import DecisionTrees, Forest


def read_pairs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the training and test points, each as `(row_id, x, y)`, dropping points with missing values."""
    points_df = read_table(spark, data_dir, "curve_points")
    train_df, test_df = (
        points_df.select("row_id", f"x_{split}", f"y_{split}")
        for split in ("train", "test")
    )
    return (
        train_df.toDF("row_id", "x", "y").dropna(),
        test_df.toDF("row_id", "x", "y").dropna(),
    )


@job
def curve_linear_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a simple linear regression on the training set, and evaluate it on the test set."""
    train_df, test_df = read_pairs(spark, data_dir)
    slope = F.when(F.count("*") > 0, F.zeroifnull(F.regr_slope("y", "x")))
    fit_df = train_df.agg(F.count("*"), slope, F.avg("y") - slope * F.avg("x")).toDF(
        "n_train", "slope", "intercept"
    )
    fit_cols = {
        name: F.lit(value).cast(fit_df.schema[name].dataType)
        for name, value in collect_single_row(fit_df).items()
    }
    pred_df = test_df.withColumn(
        "prediction", fit_cols["intercept"] + fit_cols["slope"] * F.col("x")
    )
    report_df = (
        regression_metrics(pred_df, "y")
        .withColumns(fit_cols)
        .withColumnRenamed("n_rows", "n_test")
    )
    return report_df.select(
        "n_train", "n_test", "slope", "intercept", "mse", "rmse", "mae", "r2"
    )


@job
def curve_best_polynomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a polynomial degree from 2 to 10 by 8-fold cross-validation, refit, and evaluate on the test set."""
    train_df, test_df = read_pairs(spark, data_dir)
    degrees = range(2, 11)
    expansion, factors = _fold_factors(train_df, max(degrees), folds=8)
    trials = cross_validate_degrees(factors, degrees)
    best_degree = best_trial(trials, lowest=True).settings["degree"]
    pred_df = (
        reduce(add, factors)
        .leading(best_degree)
        .fit()
        .transform(expansion.transform(test_df))
    )
    test_mse = collect_single_row(regression_metrics(pred_df, "y"))["mse"]
    rows = [
        (d, trial.mean, d == best_degree, test_mse if d == best_degree else None)
        for d, trial in zip(degrees, trials)
    ]
    return create_local_df(
        spark, rows, "degree int, cv_mse double, is_best boolean, test_mse double"
    )


@job
def curve_degree_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and 10-fold cross-validation error up to degree 15, to show underfitting and overfitting."""
    degrees = (1, 2, 3, 4, 6, 10, 15)
    _, factors = _fold_factors(read_pairs(spark, data_dir)[0], max(degrees), folds=10)
    rows = []
    for degree, trial in zip(degrees, cross_validate_degrees(factors, degrees)):
        train_factor = reduce(add, factors).leading(degree)
        rows.append(
            (degree, train_factor.mse(train_factor.fit()), trial.mean, trial.deviation)
        )
    return create_local_df(
        spark, rows, "degree int, train_mse double, cv_mse double, cv_std double"
    )


@job
def tree_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit regression trees of depth 2 and 5, and return each tree's leaf intervals in ascending x order."""
    train_df = assemble_features(read_pairs(spark, data_dir)[0], ["x"])
    depths = (2, 5)
    estimators = [
        DecisionTrees("variance", depth, label="y", output=f"depth_{depth}")
        for depth in depths
    ]
    trees = run_concurrently(
        spark, lambda estimator: estimator.fit(train_df), estimators
    )
    grid_df = assemble_features(
        spark.range(500).select((F.col("id") / 100).alias("x")), ["x"]
    )
    for tree in trees:
        grid_df = tree.transform(grid_df)
    JobOutput(spark, output_dir).report(predictions=grid_df.drop("features"))
    rows = [
        (depth, *leaf)
        for depth, tree in zip(depths, trees)
        for leaf in _leaf_intervals(tree, depth)
    ]
    schema = "max_depth int, leaf_no int, x_low double, x_high double, n_rows bigint, prediction double"
    return create_local_df(spark, rows, schema)


def _fold_factors(
    train_df: DataFrame, degree: int, folds: int
) -> tuple[Powers, list[RowFactor]]:
    expansion = Powers.spanning(train_df, "x", degree)
    folds_df = expansion.transform(assign_folds(train_df, "row_id", folds))
    return expansion, list(
        factorize_groups(folds_df, "features", "y", F.col("fold")).values()
    )


def _leaf_intervals(tree: Forest, depth: int) -> list[tuple]:
    """Return the leaves of a shallow single-feature tree with their bounds, numbered in ascending x order."""
    nodes = {
        node["node_id"]: node
        for node in collect_bounded(tree.nodes, 2 ** (depth + 1), "nodes")
    }

    def get_leaves(node_id: int, low: float | None, high: float | None) -> list[tuple]:
        node = nodes[node_id]
        if node["feature"] is None:
            return [(low, high, node["n_rows"], node["value"])]
        return get_leaves(2 * node_id, low, node["threshold"]) + get_leaves(
            2 * node_id + 1, node["threshold"], high
        )

    return [
        (leaf_no, *leaf) for leaf_no, leaf in enumerate(get_leaves(1, None, None), 1)
    ]
