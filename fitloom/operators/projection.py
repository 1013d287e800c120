"""Select, drop and reshape columns with stricter validation and more flexible selectors than Spark's built-ins."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fitloom.functions.columns import column, columns, nan_to_null, quote_identifier


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a `ValueError` listing any required columns that are missing."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in names if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"Missing columns: {', '.join(missing_cols)}")


def select_columns(df: DataFrame, *selectors: str | int | slice) -> DataFrame:
    """Select columns by name, position, slice of positions or inclusive slice of names."""
    return df.select(columns(_resolve_selectors(df, selectors)))


def select_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Select the columns whose name contains a match for the regex `pattern`."""
    return df.select(columns(name for name in df.columns if re.search(pattern, name)))


def drop_columns(df: DataFrame, *selectors: str | int | slice) -> DataFrame:
    """Drop columns using the same selectors as `select_columns`. Unknown names raise a `ValueError`."""
    cols_to_drop = set(_resolve_selectors(df, selectors))
    return df.select(columns(name for name in df.columns if name not in cols_to_drop))


def filter_incomplete_rows(
    df: DataFrame, names: Sequence[str], output: str = "missing"
) -> DataFrame:
    """Return rows with null or NaN in any of the given columns, listing the affected columns in `output`."""
    null_checks = {name: nan_to_null(df, name).isNull() for name in names}
    null_cols = F.array_compact(
        F.array(*[F.when(is_null, name) for name, is_null in null_checks.items()])
    )
    return df.filter(F.greatest(F.lit(False), *null_checks.values())).withColumn(
        output, null_cols
    )


def recode(df: DataFrame, name: str, mapping: Mapping) -> DataFrame:
    """Apply all replacements in `mapping` to a column simultaneously, leaving unmapped values unchanged."""
    value = column(name)
    for old, new in mapping.items():
        value = F.when(column(name).eqNullSafe(old), new).otherwise(value)
    return df.withColumn(name, value)


def join_on_row_key(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Full outer join two DataFrames on `key`. Overlapping non-key columns raise a `ValueError`."""
    overlapping_cols = sorted(set(df.columns) & set(other.columns) - {key})
    if overlapping_cols:
        raise ValueError(f"Both tables have the columns: {', '.join(overlapping_cols)}")
    return df.join(other, key, "full")


def assemble_features(
    df: DataFrame, names: Sequence[str], output: str = "features"
) -> DataFrame:
    """Concatenate numeric columns and arrays into one array of doubles."""
    require_columns(df, names)
    array_flags = [isinstance(df.schema[name].dataType, ArrayType) for name in names]
    if not any(array_flags):
        vector_sql = (
            f"array({', '.join(f'double({quote_identifier(name)})' for name in names)})"
        )
    else:
        parts = [
            quote_identifier(n) if is_array else f"array({quote_identifier(n)})"
            for n, is_array in zip(names, array_flags)
        ]
        vector_sql = (
            f"concat({', '.join(f'cast({part} AS array<double>)' for part in parts)})"
        )
    return df.withColumn(output, F.expr(vector_sql).cast("array<double>"))


def unpack_features(
    df: DataFrame, names: Sequence[str], features: str = "features"
) -> DataFrame:
    """Replace an array column with one named column per element."""
    return df.withColumns(
        {name: column(features)[i] for i, name in enumerate(names)}
    ).drop(features)


def _resolve_selectors(
    df: DataFrame, selectors: Iterable[str | int | slice]
) -> list[str]:
    existing_cols = df.columns
    names = []
    for selector in selectors:
        if isinstance(selector, slice):
            first, last = selector.start, selector.stop
            require_columns(
                df, [bound for bound in (first, last) if isinstance(bound, str)]
            )
            start = existing_cols.index(first) if isinstance(first, str) else first
            stop = existing_cols.index(last) + 1 if isinstance(last, str) else last
            names += existing_cols[start : stop : selector.step]
        else:
            names.append(
                existing_cols[selector] if isinstance(selector, int) else selector
            )
    require_columns(df, names)
    return names
