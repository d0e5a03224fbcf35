"""Load reference SQL implementations of the jobs, written in DuckDB's dialect.

Each package stores its queries in a `sql` folder, named after the functions they describe. They
serve as test oracles and concise documentation of each job's logic; the jobs never run them.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+) ?([^{}]*)\}\}")


def list_sql_names(*extra_roots: Path) -> set[str]:
    """Return the names of all queries in this library and in packages under `extra_roots`."""
    return set(_files(extra_roots))


def load_sql(name: str, *extra_roots: Path) -> str:
    """Load the query `name`, recursively expanding includes and wrapping them in parentheses.

    `{{other}}` includes a file, and `{{other text}}` also substitutes `text` for `$1` in that file.
    """

    def expand_include(match: re.Match) -> str:
        return "(\n" + load_sql(match[1], *extra_roots).replace("$1", match[2]) + ")"

    return _INCLUDE.sub(
        expand_include, _files(extra_roots)[name].read_text(encoding="utf-8")
    )


def _files(extra_roots: tuple[Path, ...]) -> dict[str, Path]:
    roots = (Path(__file__).parent, *extra_roots)
    return {path.stem: path for root in roots for path in root.glob("*/sql/*.sql")}
