"""Parse dates and goal counts from raw string columns.

The rules are defined as SQL strings because the published staging view must apply identical logic.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when

from touchline.functions.identifiers import quoted

# Two-digit years at or above the pivot map to 19xx. The marts and the dashboard differ on the year 69.
STAGING_PIVOT = 70
DASHBOARD_PIVOT = 69

_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?:19|20)?[0-9]{2}\z"
_GOAL_COUNT_PATTERN = r"^ *-?[0-9]{1,3}(?:\.[0-9]+)? *\z"

# Rounding depends only on the first decimal digit and on whether any later digit is non-zero.
_DECIMALS_PATTERN = r"(\.[0-9])0*([1-9]?)[0-9]*"


def parse_date_sql(column: str, pivot: int = STAGING_PIVOT) -> str:
    """Build the SQL expression for ``parse_date``."""
    col_sql = quoted(column)
    day = f"substring_index({col_sql}, '/', 1)"
    month = f"substring_index(substring_index({col_sql}, '/', 2), '/', -1)"
    year = f"substring_index({col_sql}, '/', -1)"
    full_year = f"lpad({year}, 4, IF(right({col_sql}, 2) < '{pivot:02d}', '20', '19'))"
    return (
        f"CASE WHEN {col_sql} RLIKE r'{_DATE_PATTERN}' "
        f"THEN try_cast(concat({full_year}, '-', {month}, '-', {day}) AS DATE) END"
    )


def cast_goals_sql(column: str) -> str:
    """Build the SQL expression for ``cast_goals``. Single digits (nearly all values) skip the regex."""
    col_sql = quoted(column)
    shortened_sql = f"regexp_replace({col_sql}, r'{_DECIMALS_PATTERN}', '$1$2')"
    return (
        f"CASE WHEN ascii({col_sql}) BETWEEN 48 AND 57 AND substring({col_sql}, 2) IN ('', '.0') "
        f"THEN ascii({col_sql}) - 48 "
        f"WHEN {col_sql} RLIKE r'{_GOAL_COUNT_PATTERN}' "
        f"THEN CAST(bround(try_cast({shortened_sql} AS DECIMAL(5, 2))) AS INT) END"
    )


def parse_date(column: str, pivot: int = STAGING_PIVOT) -> Column:
    """Parse a ``day/month/year`` date (1900-2099, two- or four-digit year), returning null if invalid."""
    return expr(parse_date_sql(column, pivot))


def parse_date_lenient(column: str) -> Column:
    """Parse a date using the dashboard's two-digit year pivot."""
    return parse_date(column, DASHBOARD_PIVOT)


def parse_date_strict(column: str) -> Column:
    """Like ``parse_date``, but fail the query on unparseable input. Nulls pass through."""
    return _raise_if_unparseable(column, parse_date(column))


def cast_goals(column: str) -> Column:
    """Cast a count of up to three digits (``2``, ``2.0``, ``-1``), rounding half to even; null if invalid."""
    return expr(cast_goals_sql(column))


def cast_goals_strict(column: str) -> Column:
    """Like ``cast_goals``, but fail the query on unparseable input. Nulls pass through."""
    return _raise_if_unparseable(column, cast_goals(column))


def is_unparseable(column: str, parsed: Column) -> Column:
    """Check whether a non-null input was parsed to null."""
    return col(quoted(column)).isNotNull() & parsed.isNull()


def _raise_if_unparseable(column: str, parsed: Column) -> Column:
    message = concat(lit(f"unreadable {column}: "), col(quoted(column)))
    return when(is_unparseable(column, parsed), raise_error(message)).otherwise(parsed)
