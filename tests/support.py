"""Shared test helpers for building small DataFrames, reading input tables and comparing results."""

import contextlib
import datetime
import hashlib
import io
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def read_frame(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def read_report(output_dir: str, name: str) -> pd.DataFrame:
    (file,) = Path(output_dir, name).glob("*.json")
    return pd.read_json(file, lines=True, precise_float=True, dtype=False)


def read_images(data_dir: str, dataset: str, labelled: bool = True) -> pd.DataFrame:
    """Return a dataset's images whose pixel count matches their declared shape, sorted by ID."""
    images = read_frame(data_dir, "images").dropna(
        subset=["pixels", "label"] if labelled else ["pixels"]
    )
    has_expected_shape = (
        images.pixels.map(len) == images.height * images.width * images.channels
    )
    return images[has_expected_shape & (images.dataset == dataset)].sort_values(
        "image_id", ignore_index=True
    )


def physical_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def latest_plans(spark, count: int) -> list[str]:
    """Return the physical plans of the last `count` SQL executions, including writes."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .takeRight(count)
    )
    return [
        executions.apply(index).physicalPlanDescription()
        for index in range(executions.size())
    ]


def collect(df, *sort_columns: str) -> pd.DataFrame:
    """Collect a Spark DataFrame to pandas, sorted by the given columns."""
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def matrix(vectors) -> np.ndarray:
    return np.array(list(vectors), dtype=float)


def examples(
    spark, features: np.ndarray, labels=None, partitions: int = 3, **extra_columns
):
    """Create a DataFrame with `id`, `features`, and optionally `label` and extra columns."""
    label_column = {} if labels is None else {"label": labels}
    table = pa.table(
        {
            "id": np.arange(len(features)),
            "features": features.tolist(),
            **label_column,
            **extra_columns,
        }
    )
    return spark.createDataFrame(table).repartition(partitions)


def shuffle_by_hash(pdf: pd.DataFrame, seed: int, *key_columns: str) -> pd.DataFrame:
    """Sort rows by the MD5 hex digest of `<seed>:<key>:...`."""
    hash_inputs = [
        ":".join(map(str, (seed, *row)))
        for row in pdf[list(key_columns)].itertuples(index=False)
    ]
    return pdf.iloc[
        np.argsort([hashlib.md5(text.encode()).hexdigest() for text in hash_inputs])
    ]


def holdout_split(
    pdf: pd.DataFrame, test_pct: int, seed: int, *key_columns: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the train and test sets, with the test set sorted by key."""
    shuffled = shuffle_by_hash(pdf, seed, *key_columns)
    test_count = -(-len(pdf) * test_pct // 100)
    return shuffled[test_count:], shuffled[:test_count].sort_values(
        list(key_columns), ignore_index=True
    )


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats within `tolerance`."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row!s:.400} != {expected_row!s:.400}"


def _sorted_rows(table: pa.Table) -> list[list]:
    def normalize_timestamp(value):
        is_tz_aware = isinstance(value, datetime.datetime) and value.tzinfo
        return (
            value.astimezone(datetime.UTC).replace(tzinfo=None)
            if is_tz_aware
            else value
        )

    def sort_key(row: list) -> list[str]:
        exact_keys = [str(value) for value, kind in zip(row, kinds) if kind == "exact"]
        return exact_keys + [
            f"{value or 0:.6f}{value is None}"
            for value, kind in zip(row, kinds)
            if kind == "float"
        ]

    kinds = [
        "float" if pa.types.is_floating(t) else "list" if t.num_fields else "exact"
        for t in table.schema.types
    ]
    return sorted(
        (
            [normalize_timestamp(value) for value in row.values()]
            for row in table.to_pylist()
        ),
        key=sort_key,
    )


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _values_match(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def track_collected_bytes(spark, monkeypatch) -> list[int]:
    """Return a list that records the byte size of each table later collected to the driver with `toArrow`."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return sizes
