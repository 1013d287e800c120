"""Read and write the wide CSV format used to publish time series: one column per entity and measure."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.columns import column, nan_to_null, quote_identifier
from fitloom.runtime.bounded import collect_distinct_values
from fitloom.runtime.sessions import with_settings

MAX_ENTITIES = 2000

_CSV_OPTIONS = {
    "header": True,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssX",
}


def write_wide_csv(
    df: DataFrame, path: str, time_col: str, entity_col: str, measures: Sequence[str]
) -> None:
    """Pivot and write one row per timestamp, with sums in `<entity>_<measure>` columns. Nulls and NaNs are ignored."""
    entities = collect_distinct_values(df, entity_col, MAX_ENTITIES)
    sums = df.groupBy(column(time_col), column(entity_col)).agg(
        F.array(*[F.sum(nan_to_null(df, measure)) for measure in measures]).alias(
            "sums"
        )
    )
    entry = F.struct(F.array_position(F.lit(entities), column(entity_col)), "sums")
    by_time = sums.groupBy(column(time_col)).agg(
        F.map_from_entries(F.collect_list(entry)).alias("cells")
    )
    pivot_exprs = [
        f"cells[{entity_idx}][{measure_idx}] AS {quote_identifier(f'{name}_{measure}')}"
        for entity_idx, name in enumerate(entities, 1)
        for measure_idx, measure in enumerate(measures)
    ]
    if len({name.lower() for name in entities}) < len(entities):
        # By default Spark refuses to write columns whose names differ only in case.
        by_time = with_settings(by_time, {"spark.sql.caseSensitive": "true"})
    by_time.selectExpr(quote_identifier(time_col), *pivot_exprs).write.options(
        **_CSV_OPTIONS
    ).csv(path)


def read_wide_csv(
    spark: SparkSession, path: str, time_col: str, pattern: str
) -> DataFrame:
    """Read the columns whose header contains a match for `pattern`. Other columns are pruned without being parsed."""
    header = spark.read.csv(path).first()
    schema = ", ".join(
        f"_c{i} {'timestamp' if name == time_col else 'double'}"
        for i, name in enumerate(header)
    )
    selected_cols = [
        F.col(f"_c{i}").alias(name)
        for i, name in enumerate(header)
        if re.search(pattern, name)
    ]
    return (
        spark.read.options(**_CSV_OPTIONS)
        .schema(schema)
        .csv(path)
        .select(selected_cols)
    )
