"""Registry for looking up queries and their SQL statements by name."""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "loading",
    "marts",
    "quality",
    "dashboard",
    "upkeep",
    "analysis",
    "live",
    "modelling",
)

_PLANS_DIR = Path(__file__).parent
_STEP_CHAIN_PATTERN = re.compile(r"\{([a-z_]+(?: \| [a-z_]+)*)\}")


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each area's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"{__package__}.{area}.queries") for area in AREAS
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def load_sql_statements() -> dict[str, str]:
    """Load the DuckDB statement for each query that has one, keyed by query name.

    The statements read from views named after the input tables and omit the run timestamp, ``calculated_at``.
    """
    files = (
        path for area in AREAS for path in sorted((_PLANS_DIR / area).glob("*.sql"))
    )
    return {
        path.stem: expand_sql_steps(path.read_text(encoding="utf-8")) for path in files
    }


def expand_sql_steps(statement: str, source: str = "") -> str:
    """Expand a statement's shared step placeholders into nested subqueries.

    For example, ``{raw_matches | staged | sides}`` applies two SQL templates from ``steps`` to ``raw_matches``
    in order. Each template refers to the preceding relation as ``{input}``.
    """

    def expand_chain(match: re.Match) -> str:
        table_name, *steps = match[1].split(" | ")
        relation = source if table_name == "input" else table_name
        for step in steps:
            step_sql = (_PLANS_DIR / "steps" / f"{step}.sql").read_text(
                encoding="utf-8"
            )
            relation = f"({expand_sql_steps(step_sql, relation)})"
        return relation

    return _STEP_CHAIN_PATTERN.sub(expand_chain, statement)
