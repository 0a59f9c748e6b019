"""DuckDB reference implementations of the queries, stored in each package's ``sql`` directory.

They are written for clarity, not for scale, and the tests use them to cross-check results.
A ``${name}`` placeholder expands to the statement of that name, as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> set[str]:
    return set(_SQL_FILES)


def statement(name: str) -> str:
    """Return the SQL statement ``name`` with its dependencies recursively inlined."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{statement(match[1])})", template)
