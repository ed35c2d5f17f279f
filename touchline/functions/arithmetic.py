"""Sums and ratios with explicit handling of nulls and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, try_divide, when


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def sums(*columns: str) -> list[Column]:
    """Apply ``sum_or_zero`` to each column, aliased to its original name."""
    return [sum_or_zero(column).alias(column) for column in columns]


def ratio_or_zero(
    numerator: Column | str, denominator: Column | str, scale: int = 1
) -> Column:
    """Return ``scale * numerator / denominator`` if ``denominator`` is positive, otherwise 0."""
    denominator = _to_column(denominator)
    return when(
        denominator > 0, try_divide(_to_column(numerator) * scale, denominator)
    ).otherwise(0.0)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, places: int, scale: int = 1
) -> Column:
    """Return ``scale * numerator / denominator`` for integer columns, rounded half away from zero.

    Returns null if ``denominator`` is 0. Uses decimal division because 41 / 40 is slightly below
    1.025 in binary floating point.
    """
    decimal_type = "decimal(19, 0)"
    ratio = try_divide(
        (_to_column(numerator) * scale).cast(decimal_type),
        _to_column(denominator).cast(decimal_type),
    )
    return F.round(ratio, places).cast("double")


def clamp(column: Column | str, low: float, high: float) -> Column:
    """Clamp a non-null column to the range ``[low, high]``."""
    return least(greatest(column, lit(low)), lit(high))
