"""Reference SQL for the queries, run in DuckDB against views named after the input tables.

The statements are stored in a `sql` directory next to the code they verify. They favour obvious
correctness over performance, and the tests compare each query with its reference statement.
"""

import re
from pathlib import Path

from dexloom.config import BUILD_TIME, FEED_BUILD_TIME, MARKET, PERIOD_START

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_SQL_CONSTANTS = {
    "NATIVE": f"'{MARKET.native_token}'",
    "PERIOD_START": str(PERIOD_START),
    "BUILD_TIME": str(BUILD_TIME),
    "FEED_BUILD_TIME": str(FEED_BUILD_TIME),
}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Render a SQL statement, replacing each `{{NAME}}` with a constant or another statement."""

    def resolve_placeholder(placeholder: re.Match) -> str:
        return _SQL_CONSTANTS.get(placeholder[1]) or f"(\n{statement(placeholder[1])})"

    return re.sub(
        r"\{\{(\w+)\}\}",
        resolve_placeholder,
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
