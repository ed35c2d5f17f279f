"""Date and time helpers for seasons, weeks, months and UTC conversion."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    current_timestamp,
    date_add,
    expr,
    lit,
    lpad,
    month,
    pmod,
    substring,
    translate,
    trunc,
    unix_micros,
)

SEASON_START_MONTH = 8

# Period label for matches with a null date.
UNDATED = "NaT"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def get_season_code(day: dt.date) -> str:
    """Return the season code for ``day``, e.g. ``2425`` from 1 August 2024 to 31 July 2025."""
    start_year = day.year - (day.month < SEASON_START_MONTH)
    return "".join(f"{year:04d}"[2:] for year in (start_year, start_year + 1))


def season_start_year(day: Column | str) -> Column:
    """Return the calendar year in which a date's season began."""
    return F.year(day) - (month(day) < SEASON_START_MONTH).cast("int")


def season_code(day: Column | str) -> Column:
    """Return the season code for a date column, or null for a null date. See ``get_season_code``."""
    start_year = season_start_year(day)
    return lpad(
        (start_year % 100 * 100 + (start_year + 1) % 100).cast("string"), 4, "0"
    )


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def week_label(day: Column | str) -> Column:
    """The date's Monday and Sunday, like ``2024-07-29/2024-08-04``."""
    monday = week_start(day)
    label = concat(monday.cast("string"), lit("/"), date_add(monday, 6).cast("string"))
    return coalesce(label, lit(UNDATED))


def month_label(day: Column | str) -> Column:
    """Format a date as its year and month, e.g. ``2024-08``."""
    return coalesce(substring(trunc(day, "month").cast("string"), 1, 7), lit(UNDATED))


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + unix_micros(timestamp) * expr("INTERVAL '0.000001' SECOND")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_ntz(timestamp).cast("date")


def format_utc_iso(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 string in UTC, e.g. ``2024-09-30T06:00:01.000000``."""
    iso_seconds = translate(
        substring(to_utc_ntz(timestamp).cast("string"), 1, 19), " ", "T"
    )
    micros = lpad(
        pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND)).cast("string"), 6, "0"
    )
    return concat(iso_seconds, lit("."), micros)


def run_timestamp(as_of: dt.datetime | None = None) -> Column:
    """Return the timestamp shared by all rows of a mart: ``as_of`` if given, otherwise the query start time."""
    return current_timestamp() if as_of is None else lit(as_of)
