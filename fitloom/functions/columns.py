"""Scalar helpers for identifier quoting, null handling, safe division and floating-point comparison."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def quote_identifier(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or spaces."""
    return F.col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Apply `column` to each name."""
    return [column(name) for name in names]


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null, since Spark aggregates skip nulls but propagate NaN."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.nanvl(column(name), F.lit(None))
    return column(name)


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the named columns are non-null."""
    return F.expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in names)
        or "true"
    )


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_for_comparison(value: Column, decimals: int = 9) -> Column:
    """Round off floating-point error so that mathematically equal values compare as equal."""
    return F.rint(value * 10.0**decimals) / 10.0**decimals
