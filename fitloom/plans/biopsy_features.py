"""Correlation analysis, feature selection and dimensionality reduction for the 30 biopsy features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.correlation import (
    correlated_features,
    label_correlations,
    pearson_table,
    prune_collinear,
    unexplained_variance_ratios,
)
from fitloom.operators.moments import Moments, moments
from fitloom.operators.pca import PrincipalComponents
from fitloom.operators.profiling import histograms_by_class
from fitloom.operators.projection import unpack_features
from fitloom.operators.sampling import bootstrap_counts
from fitloom.plans.catalog import job
from fitloom.runtime.bounded import create_local_df
from fitloom.sources.outputs import JobOutput
from fitloom.sources.schemas import BIOPSY_FEATURES
from fitloom.sources.tables import read_table

KEY = "biopsy_id"
LABEL = "diagnosis"
RETAINED_VARIANCE = 0.85


def read_complete_biopsies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the biopsies, dropping rows with missing values."""
    return read_table(spark, data_dir, "biopsies").dropna()


def labelled_moments(biopsies_df: DataFrame) -> Moments:
    """Compute the joint moments of all features and the diagnosis."""
    return moments(biopsies_df, [*BIOPSY_FEATURES, LABEL])


@job
def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram per feature and diagnosis, to show which features separate the classes."""
    histograms_df = histograms_by_class(
        read_table(spark, data_dir, "biopsies"), BIOPSY_FEATURES, LABEL
    )
    return histograms_df.withColumnRenamed("column_name", "feature")


@job
def covariance_pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance and Pearson correlation of every feature pair, using pairwise-complete rows."""
    matrix_df = pearson_table(read_table(spark, data_dir, "biopsies"), BIOPSY_FEATURES)
    return matrix_df.withColumnsRenamed(
        {"column_a": "feature_a", "column_b": "feature_b"}
    )


@job
def label_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their correlation with the diagnosis, and select those above 0.6."""
    stats = labelled_moments(read_complete_biopsies(spark, data_dir))
    correlations = label_correlations(stats, LABEL)
    selected = correlated_features(stats, LABEL)
    rows = [
        (name, pearson, rank, name in selected)
        for rank, (name, pearson) in enumerate(correlations.items(), 1)
    ]
    return create_local_df(
        spark,
        rows,
        "feature string, pearson double, strength_rank int, is_selected boolean",
    )


@job
def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each feature against the other 29."""
    unexplained_ratios = unexplained_variance_ratios(
        moments(read_complete_biopsies(spark, data_dir), BIOPSY_FEATURES)
    )
    rows = [
        (name, ratio, 1 / ratio if ratio else None)
        for name, ratio in unexplained_ratios.items()
    ]
    return create_local_df(
        spark, rows, "feature string, unexplained double, vif double"
    )


@job
def vif_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the features correlated with the diagnosis until no VIF exceeds 5, once per drop rule."""
    stats = labelled_moments(read_complete_biopsies(spark, data_dir))
    rows = []
    for rule in ("name", "highest"):
        result = prune_collinear(stats.of(correlated_features(stats, LABEL)), rule=rule)
        rows += [
            (rule, name, round_no, None)
            for round_no, name in enumerate(result.dropped, 1)
        ]
        rows += [(rule, name, None, vif) for name, vif in result.kept.items()]
    return create_local_df(
        spark,
        rows,
        "drop_rule string, feature string, dropped_round int, final_vif double",
    )


@job
def pca_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the loadings of the components that explain 85% of the variance, flagging the top four of each."""
    pca = PrincipalComponents(BIOPSY_FEATURES, RETAINED_VARIANCE).fit(
        read_complete_biopsies(spark, data_dir)
    )
    variance_df = pca.variance_table(spark)
    JobOutput(spark, output_dir).report(explained_variance=variance_df)
    return (
        pca.loading_table(spark)
        .withColumn("is_top", F.col("loading_rank") <= 4)
        .join(variance_df, "component")
    )


@job
def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each complete biopsy onto the principal components that explain 85% of the variance."""
    biopsies_df = read_complete_biopsies(spark, data_dir)
    pca = PrincipalComponents(BIOPSY_FEATURES, RETAINED_VARIANCE).fit(biopsies_df)
    return pca.transform(biopsies_df).select(KEY, LABEL, "scores")


@job
def pca_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project radius and perimeter onto one component, and return each row's reconstruction and squared error."""
    col_map = {"mean_radius": "restored_radius", "mean_perimeter": "restored_perimeter"}
    features_df = read_table(spark, data_dir, "biopsies").select(KEY, *col_map).dropna()
    pca = PrincipalComponents(list(col_map), keep=1, standardize=False).fit(features_df)
    restored_df = unpack_features(
        pca.restore(pca.transform(features_df)), list(col_map.values()), "restored"
    )
    error = sum(
        (F.col(original_col) - F.col(restored_col)) ** 2
        for original_col, restored_col in col_map.items()
    )
    return restored_df.select(
        KEY,
        F.col("scores")[0].alias("score"),
        *col_map.values(),
        error.alias("squared_error")
    )


@job
def bootstrap_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw 100 bootstrap samples of the labelled biopsies, represented as per-row draw counts."""
    return bootstrap_counts(
        read_table(spark, data_dir, "biopsies").select(KEY, LABEL).dropna(),
        [KEY],
        replicates=100,
    )
