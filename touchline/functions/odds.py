"""Column expressions for bookmakers' decimal odds, stored in columns like ``bk1h``, ``bk1d`` and ``bk1a``."""

from pyspark.sql import Column
from pyspark.sql.functions import col, struct, when

BOOKMAKERS = ("bk1", "bk2")


def is_valid_odds(odds: Column) -> Column:
    """Check that odds are finite and above 1. NaN is rejected too, as Spark sorts it above infinity."""
    return (odds > 1) & (odds < float("inf"))


def prices(bookmaker: str) -> Column:
    """Return a bookmaker's odds as a struct of ``H``, ``D`` and ``A``, or null unless all three are valid."""
    home, draw, away = (col(f"{bookmaker}{outcome}") for outcome in "hda")
    all_valid = is_valid_odds(home) & is_valid_odds(draw) & is_valid_odds(away)
    return when(all_valid, struct(home.alias("H"), draw.alias("D"), away.alias("A")))


def overround(odds: Column) -> Column:
    """Return the sum of the three inverse odds. The excess over 1 is the bookmaker's margin."""
    return 1 / odds["H"] + 1 / odds["D"] + 1 / odds["A"]


def probability(odds: Column, outcome: str) -> Column:
    """Return the implied probability of ``H``, ``D`` or ``A``, normalized to remove the margin."""
    return 1 / odds[outcome] / overround(odds)
