"""Tests for ranks, running totals, quantiles, splits and sampling, with the large-table code paths forced on."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from fitloom.operators import order_statistics, ranking, sampling, splitting
from fitloom.runtime.bounded import create_local_df
from tests.support import collect, physical_plan, shuffle_by_hash


@pytest.fixture
def skewed(spark):
    """Return skewed data with half the rows in one group, a null group key, one-third zeros and a few outliers."""
    return spark.range(6000, numPartitions=5).selectExpr(
        "id",
        "if(id % 2 = 0, 0, nullif(id % 7, 3)) AS group",
        "if(id % 3 = 0, 0, if(id % 499 = 0, 1e250 * id, if(id % 11 > 0, 5 + sin(id) / 1e9, null))) AS v",
    )


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small test inputs are not merged into a single range partition."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def narrowing(monkeypatch):
    monkeypatch.setattr(order_statistics, "SORTED_ROWS", 0)
    monkeypatch.setattr(order_statistics, "BINS", 16)


@pytest.mark.usefixtures("uncoalesced")
def test_row_numbers_are_consecutive_across_range_partitions(skewed):
    actual = collect(
        ranking.with_row_numbers(
            skewed, [F.desc_nulls_last("v"), F.col("id")], ["group"]
        )
    )

    groups = actual.sort_values(["v", "id"], ascending=[False, True]).groupby(
        "group", dropna=False
    )
    assert len(actual) == 6000
    assert actual.row_no.eq(groups.cumcount() + 1).all()
    assert actual.row_no_total.eq(groups.id.transform("size")).all()


@pytest.mark.usefixtures("uncoalesced")
@pytest.mark.parametrize("block", [None, "id div 100"])
def test_running_totals_accumulate_across_blocks(skewed, block):
    amounts = {"sum": F.when(F.col("v").isNotNull(), F.col("id"))}
    totals_df = ranking.with_running_totals(
        skewed, [F.col("id")], amounts, ["group"], block and F.expr(block)
    )
    actual = collect(totals_df, "id")

    groups = actual.id.where(actual.v.notna(), 0).groupby(actual.group, dropna=False)
    assert actual["sum"].eq(groups.cumsum()).all()
    assert actual.sum_total.eq(groups.transform("sum")).all()


def test_mark_best_skips_nulls_and_breaks_ties(spark):
    df = create_local_df(
        spark,
        [(1, 1, None), (1, 3, 0.5), (1, 2, 0.5), (2, 4, None)],
        "g int, id int, loss double",
    )

    assert collect(
        ranking.mark_best(df, F.col("loss"), F.col("id"), ["g"]), "id"
    ).is_best.tolist() == [0, 1, 0, 0]


@pytest.mark.usefixtures("narrowing", "uncoalesced")
@pytest.mark.parametrize("max_groups", [100, 2])
def test_quantiles_are_exact_on_skewed_values(skewed, monkeypatch, max_groups):
    monkeypatch.setattr(order_statistics, "MAX_GROUPS", max_groups)
    df = skewed.withColumn("v", F.expr("if(group <=> 5, null, v)"))
    probabilities = {"a": 0, "b": 0.25, "c": 0.77, "d": 1}

    actual = collect(
        order_statistics.quantiles(df, ["v"], probabilities, ["group"]), "group"
    )
    expected = (
        collect(df)
        .groupby("group", dropna=False)
        .v.quantile(list(probabilities.values()))
        .to_numpy()
    )
    assert_allclose(
        actual[list(probabilities)].to_numpy().ravel(), expected, rtol=1e-15
    )


@pytest.mark.usefixtures("narrowing")
def test_values_at_ranks_handles_infinities_and_large_consecutive_ids(spark):
    ids_df = spark.range(2**62, 2**62 + 3000)
    inf_df = spark.range(101).selectExpr(
        "if(id < 30, double('-inf'), if(id > 90, double('inf'), id)) AS id"
    )

    assert order_statistics.values_at_ranks(ids_df, F.col("id"), lambda _: [1234])[
        ()
    ].values == {1234: 2**62 + 1233}
    actual = order_statistics.values_at_ranks(inf_df, F.col("id"), lambda n: [1, 51, n])
    assert actual[()].values == {1: -np.inf, 51: 50, 101: np.inf}


@pytest.mark.usefixtures("narrowing")
def test_stratified_split_is_exact_and_avoids_shuffle(skewed):
    split_df = splitting.train_test_split(
        skewed, ["id"], test_size=0.1, seed=3, stratify=["group"]
    )

    assert "hashpartitioning" not in physical_plan(split_df)
    for _, stratum in shuffle_by_hash(collect(split_df), 3, "id").groupby(
        "group", dropna=False
    ):
        test_count = -(-len(stratum) // 10)
        assert stratum.split.tolist() == ["test"] * test_count + ["train"] * (
            len(stratum) - test_count
        )


@pytest.mark.parametrize("rows", [0, 1, 3, 23])
def test_folds_and_ordered_split_handle_small_inputs(spark, rows):
    ids_df = spark.range(rows)

    expected = [
        fold
        for fold, indices in enumerate(np.array_split(range(rows), 5))
        for _ in indices
    ]
    assert (
        collect(splitting.assign_folds(ids_df, "id", 5), "id").fold.tolist() == expected
    )
    assert splitting.part(
        splitting.ordered_split(ids_df, "id", 0.1), "val"
    ).count() == -(-rows // 10)


def test_three_way_split_sizes(spark):
    chained_df = splitting.train_val_test_split(
        spark.range(100), ["id"], test_size=0.2, val_size=0.125
    )
    halved_df = splitting.halved_holdout_split(
        spark.range(30), ["id"], holdout_size=0.1
    )

    assert collect(chained_df).split.value_counts().to_dict() == {
        "train": 70,
        "test": 20,
        "val": 10,
    }
    assert collect(halved_df).split.value_counts().to_dict() == {
        "train": 27,
        "test": 2,
        "val": 1,
    }


@pytest.mark.parametrize(
    ("ratio", "kept"), [(0.2, 20), (0.29, 29), (0.001, 0), (3, 60)]
)
def test_rebalancing(spark, ratio, kept):
    df = spark.range(160).selectExpr("id", "int(id >= 100) AS label")

    labels = collect(sampling.rebalance(df, ["id"], "label", ratio)).label
    assert np.bincount(labels, minlength=2).tolist() == [100, kept]


def test_small_and_large_sample_paths_return_same_rows(spark, monkeypatch):
    sample = collect(sampling.sample_rows(spark.range(500), ["id"], 20), "sample_no")
    monkeypatch.setattr(sampling, "SMALL_SAMPLE", 0)

    assert sample.equals(
        collect(
            sampling.sample_rows(spark.range(500).repartition(7), ["id"], 20),
            "sample_no",
        )
    )
    assert sample.sample_no.tolist() == list(range(1, 21))


def test_bootstrap_counts_are_exact_uniform_and_independent_of_partitioning(spark):
    counts, repartitioned_counts = (
        np.stack(
            collect(
                sampling.bootstrap_counts(spark.range(5300).repartition(n), ["id"], 40),
                "id",
            ).draws
        )
        for n in (1, 7)
    )

    assert (counts == repartitioned_counts).all()
    assert (counts.sum(axis=0) == 5300).all()
    assert_allclose(
        [counts[:1000].mean(), counts[-180:].mean(), counts.var()], 1, atol=0.04
    )


def test_unshuffled_batches_are_assigned_in_key_order(spark):
    actual = collect(
        sampling.assign_batches(spark.range(5), ["id"], 2, epochs=1, seed=None), "id"
    )

    assert (actual.batch_no.tolist(), set(actual.n_batches)) == ([0, 0, 1, 1, 2], {3})
