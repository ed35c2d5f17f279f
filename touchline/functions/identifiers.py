"""Identifier quoting and surrogate key generation."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Placeholder for null key components. Persisted keys depend on it, so it must never change.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def quoted(name: str) -> str:
    """Backtick-quote an identifier so Spark treats it literally, e.g. the source header ``BK1>2.5``."""
    return "`" + name.replace("`", "``") + "`"


def surrogate_key_sql(*columns: str) -> str:
    """Return the ``surrogate_key`` expression as a SQL string for use in views."""
    parts = ", ".join(
        f"coalesce(CAST({quoted(column)} AS STRING), '{NULL_KEY_PART}')"
        for column in columns
    )
    return f"md5(concat_ws('-', {parts}))"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns cast to strings and joined by ``-``. Never null."""
    return expr(surrogate_key_sql(*columns))
