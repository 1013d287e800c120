from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fitloom.llm import shards
from fitloom.llm.joins import salted_join
from fitloom.llm.shards import partition_round_robin, with_corpus_counts
from tests.llm.corpus import collect_sorted_rows


def counted(df, num_shards, **options):
    counts_df = with_corpus_counts(
        partition_round_robin(df, "shard", num_shards),
        num_shards,
        lambda shard: SimpleNamespace(keys=shard["key"].to_numpy().view("u8")),
        lambda derived, counts: pa.table(
            {"key": derived.keys.view("i8"), "count": counts}
        ),
        "key long, count long",
        **options,
    )
    return collect_sorted_rows(counts_df)


def count_with_window(df, *partition_cols):
    return collect_sorted_rows(
        df.select("key", F.count("*").over(Window.partitionBy(*partition_cols)))
    )


@pytest.mark.parametrize(("count", "fan_in"), [(7, 100), (7, 2), (1_000_000, 100)])
def test_corpus_counts_match_window_counts_with_bounded_fan_in(
    spark, monkeypatch, count, fan_in
):
    def bounded_report(*args):
        assert (report := original_report(*args)).num_rows <= fan_in
        return report

    original_report = shards._report
    monkeypatch.setattr(shards, "_report", bounded_report)
    monkeypatch.setattr(shards, "_MOST_PER_TASK", count)
    shard_expr = f"int(id % 7 * {count // 7}) AS shard"
    df = spark.range(600).selectExpr(
        shard_expr, "xxhash64(if(id % 3 = 0, 0, id % 340)) AS key"
    )
    df = df.union(spark.range(300).selectExpr("1", "xxhash64(id)"))

    assert counted(df, count, fan_in=fan_in) == count_with_window(df, "key")


def test_truncated_keys_merge_counts_and_full_keys_count_exactly(spark):
    df = spark.range(900).selectExpr(
        "int(id % 2) AS shard", "xxhash64(id % 700) AS key"
    )
    truncated_key_counts = count_with_window(df, F.expr("key < 0"), F.expr("key & 255"))

    assert (
        counted(df, 2, tail_bytes=8)
        == count_with_window(df, "key")
        != truncated_key_counts
    )
    assert counted(df, 2, tail_bytes=1) == truncated_key_counts
    with pytest.raises(ValueError, match="1 and 8 bytes"):
        counted(df, 2, tail_bytes=9)


def test_salted_join_distributes_hot_key_and_is_null_safe(spark):
    session = spark.newSession()
    for key, value in {
        "adaptive.enabled": False,
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 8,
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    skewed_df = session.range(4000).selectExpr("id", "if(id < 3998, null, id) AS site")
    sites_df = session.sql(
        "SELECT * FROM VALUES (null, 'hot'), (3998L, 'cold') AS sites(site, name)"
    )

    joined_df = salted_join(skewed_df, sites_df, ["site"], F.col("id"))

    assert dict(collect_sorted_rows(joined_df.groupBy("name").count())) == {
        "hot": 3998,
        "cold": 1,
        None: 1,
    }
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 1200
    )
