"""Tests for shared storage, size limits, tree reduction and stage persistence."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fitloom.runtime import bounded
from fitloom.runtime.batches import (
    CachedRows,
    reduce_partitions,
    sum_partitions,
    to_lists,
    to_matrix,
)
from fitloom.runtime.bounded import collect_bounded, create_local_df, join_lookup
from fitloom.runtime.storage import (
    exists,
    materialize,
    release,
    scratch_scope,
    get_checkpoint_dir,
    write_batches,
    write_table,
)
from tests.support import physical_plan


def sums_by_parity(batches):
    for batch in batches:
        ids = batch["id"].to_numpy()
        yield from (
            (parity, np.array([ids[ids % 2 == parity].sum()])) for parity in (0, 1)
        )


def test_release_deletes_only_scratch_tables(spark, out):
    with scratch_scope() as scratch_tables:
        scratch_df = materialize(spark.range(3))
    (scratch_file, *_), output_df = scratch_df.inputFiles(), write_table(
        scratch_df, out
    )
    release(*scratch_tables, output_df)

    assert not exists(spark, scratch_file)
    assert output_df.count() == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(10))

    assert materialized_df.count() == 10
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("arrow_opens_it", [True, False])
def test_write_batches_is_idempotent_on_task_retry_and_never_overwrites(
    spark, out, monkeypatch, arrow_opens_it
):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().partitionId() == 1
            and TaskContext.get().attemptNumber() == 0
        ):
            raise OSError("This failure is made up for the test")

    if not arrow_opens_it:
        monkeypatch.setattr(
            "fitloom.runtime.storage.arrow_uri", lambda _, path: f"viewfs://store{path}"
        )
    df = spark.range(100, numPartitions=3)

    assert sorted(
        row.id
        for row in write_batches(df, fail_first_attempt, df.schema, out).collect()
    ) == list(range(100))
    assert len(list(Path(out).glob("part-??????.parquet"))) == 3 * arrow_opens_it
    with pytest.raises(AnalysisException, match="already exists"):
        write_batches(df, fail_first_attempt, df.schema, out)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "ids")) == 5
    with pytest.raises(ValueError, match="at most 4 ids"):
        collect_bounded(spark.range(5), 4, "ids")


@pytest.mark.parametrize("partitions", [5, 40, 5000])
def test_reduction_is_independent_of_tree_depth(spark, partitions):
    sums = reduce_partitions(
        spark.range(1000, numPartitions=min(partitions, 40)),
        sums_by_parity,
        np.add,
        partitions,
    )

    assert {key: total.item() for key, total in sums.items()} == {
        0: 249_500,
        1: 250_000,
    }


@pytest.mark.parametrize("partitions", [3, 8, 11])
def test_chunked_sums_exactly_match_tree_reduction(spark, monkeypatch, partitions):
    def make_random_partials(batches):
        rng = np.random.default_rng(
            [TaskContext.get().partitionId(), sum(map(len, batches))]
        )
        return [(0, rng.random((3, 50_000), np.float32)), (7, rng.random(3))]

    monkeypatch.setattr("fitloom.runtime.batches.FAN_IN", 3)
    df = spark.range(100, numPartitions=partitions)
    actual = sum_partitions(df, make_random_partials, partitions, nbytes=600_000)

    assert set(actual) == {0, 7}
    for key, expected in reduce_partitions(
        df, make_random_partials, partitions=partitions
    ).items():
        np.testing.assert_array_equal(actual[key], expected, strict=True)


def test_retried_task_is_not_double_counted(spark):
    def fail_first_attempt(batches):
        yield from sums_by_parity(batches)
        if (
            TaskContext.get().partitionId() == 1
            and TaskContext.get().attemptNumber() == 0
        ):
            raise OSError("This failure is made up for the test")

    with CachedRows(spark.range(1000, numPartitions=4)) as cached:
        assert cached.reduce(fail_first_attempt)[1] == 250_000


def test_join_lookup_salts_hot_key_above_broadcast_threshold(spark, monkeypatch):
    df = spark.range(3000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 7, nullif(id % 50, 1)) AS key"
    )
    lookup_df = (
        df.filter("key < 40")
        .groupBy("key")
        .count()
        .withColumn("value", F.col("key") * 2)
    )
    expected = sorted(
        df.selectExpr("key", "id", "if(key < 40, 2 * key, null)").collect(),
        key=lambda row: row.id,
    )

    assert (
        join_lookup(df, lookup_df, "key", "count").orderBy("id").collect() == expected
    )
    monkeypatch.setattr(bounded, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(bounded, "HOT_KEYS", 2)
    salted_df = join_lookup(df, lookup_df, "key", "count")
    assert "_salt" in physical_plan(salted_df)
    assert salted_df.orderBy("id").collect() == expected


def test_vectors_round_trip_through_arrow():
    values = np.arange(12.0).reshape(4, 3)

    assert (to_matrix(to_lists(values)[1:3]) == values[1:3]).all()


@pytest.mark.parametrize(
    "vectors", [[[1.0], [1.0, 2.0]], [[1.0], None], [[1.0], [None]]]
)
def test_to_matrix_rejects_ragged_vectors_and_nulls(vectors):
    with pytest.raises(ValueError, match="equally long"):
        to_matrix(pa.array(vectors))


def test_empty_local_df_preserves_schema(spark):
    assert create_local_df(spark, [], "a int, b array<double>").dtypes == [
        ("a", "int"),
        ("b", "array<double>"),
    ]


@pytest.mark.parametrize("order", [110, 200, 230])
def test_solve_does_not_hang_after_fork(order):
    script = f"""
import subprocess, sys
import numpy as np
from fitloom.runtime.algebra import solve
subprocess.run([sys.executable, "-c", ""], preexec_fn=lambda: None)
solve(np.random.default_rng(0).random(({order}, {order})), np.eye({order}))
"""
    subprocess.run(
        [sys.executable, "-c", script],
        check=True,
        timeout=60,
        cwd=Path(__file__).parents[1],
    )
