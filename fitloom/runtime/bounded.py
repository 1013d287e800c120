"""Size-checked collects and broadcasts for small tables, with shuffle join fallbacks for larger ones."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, NumericType, StructType

from fitloom.functions.columns import column

BROADCAST_BYTES = 64 << 20
HOT_KEYS = 1000
SALT_BUCKETS = 512


def try_collect(df: DataFrame, limit: int) -> list[dict] | None:
    """Collect all rows as dicts, or return None if there are more than `limit`."""
    table = df.limit(limit + 1).toArrow()
    return table.to_pylist() if table.num_rows <= limit else None


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[dict]:
    """Collect all rows as dicts. Raise ValueError instead of truncating if there are more than `limit`."""
    rows = try_collect(df, limit)
    if rows is None:
        raise ValueError(f"Expected at most {limit} {description}, but found more")
    return rows


def collect_single_row(df: DataFrame) -> dict:
    """Collect the single row of a global aggregation."""
    (row,) = collect_bounded(df, 1, "summary row")
    return row


def collect_distinct_values(df: DataFrame, name: str, limit: int) -> list:
    """Return a column's sorted distinct non-null values. Raise ValueError if there are more than `limit`."""
    values = df.select(column(name)).where(column(name).isNotNull()).distinct()
    return sorted(
        row[name]
        for row in collect_bounded(values, limit, f"distinct values of {name}")
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Using Arrow keeps Python workers out of the query plan."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def join_local(
    df: DataFrame, by: Sequence[str], rows: Sequence[Sequence], value_schema: StructType
) -> DataFrame:
    """Inner-join driver-side rows without a shuffle. Each row holds its `by` keys, then its `value_schema` fields.

    The join is null-safe. If there are no join keys, the values are inlined in the plan as literals.
    """
    if not by:
        literals = [
            F.struct(
                *[
                    F.lit(value).cast(f.dataType).alias(f.name)
                    for value, f in zip(row, value_schema)
                ]
            )
            for row in rows
        ]
        return df.select(
            "*", F.inline(F.array(*literals).cast(ArrayType(value_schema)))
        )
    key_schema = StructType()
    for i, name in enumerate(by):
        key_schema.add(f"_key{i}", df.schema[name].dataType)
    lookup_df = create_local_df(
        df.sparkSession, rows, StructType([*key_schema, *value_schema])
    )
    # Plain equality gives a faster hash table, and is sufficient for keys that are never null in `rows`.
    join_conditions = [
        (
            column(name).eqNullSafe(F.col(key))
            if any(row[i] is None for row in rows)
            else column(name) == F.col(key)
        )
        for i, (name, key) in enumerate(zip(by, key_schema.names))
    ]
    return df.join(F.broadcast(lookup_df), join_conditions).drop(*key_schema.names)


def broadcast_if_small(df: DataFrame, limit: int = 100_000) -> DataFrame:
    """Return the DataFrame with a broadcast hint if it is within the row and byte limits, otherwise unchanged."""
    rows = df.limit(limit + 1).toArrow()
    is_small = rows.num_rows <= limit and rows.nbytes <= BROADCAST_BYTES
    return (
        F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
        if is_small
        else df
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, frequency: str
) -> DataFrame:
    """Left-join a lookup table with one row per `key`, whose `frequency` column holds the key's frequency in `df`.

    A lookup table of at most `BROADCAST_BYTES` is broadcast. A larger one uses a shuffle join,
    with null and hot keys salted to mitigate skew.
    """
    values = lookup_df.drop(frequency)
    if _measure_size_bytes(values) <= BROADCAST_BYTES:
        return df.join(F.broadcast(values), key, "left")
    most_frequent = lookup_df.orderBy(F.desc(frequency), column(key)).limit(HOT_KEYS)
    hot_keys = F.broadcast(most_frequent.select(column(key), F.lit(True).alias("_hot")))
    salt = F.when(
        F.col("_hot") | column(key).isNull(),
        F.pmod(F.spark_partition_id(), F.lit(SALT_BUCKETS)),
    )
    salts = F.when(
        F.col("_hot"), F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))
    ).otherwise(F.array(F.lit(0)))
    salted_df = (
        df.join(hot_keys, key, "left")
        .withColumn("_salt", salt.otherwise(0))
        .drop("_hot")
    )
    salted_lookup_df = (
        values.join(hot_keys, key, "left")
        .withColumn("_salt", F.explode(salts))
        .drop("_hot")
    )
    return salted_df.join(salted_lookup_df, [key, "_salt"], "left").drop("_salt")


def _measure_size_bytes(df: DataFrame) -> int:
    row_bytes = F.lit(16 * len(df.columns))
    for field in df.schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += F.zeroifnull(F.octet_length(column(field.name).cast("string")))
    return collect_single_row(df.agg(F.sum(row_bytes).alias("bytes")))["bytes"] or 0
