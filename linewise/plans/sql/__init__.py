"""DuckDB statements of what the queries return, used as independent tests.

Each ``<name>.sql`` file restates one query in plain SQL over the raw line
tables, registered as views under their table names. A file may name
another query's statement as ``{{other_name}}``; it is inlined as a
subquery, so the ingestion rules are written once.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _raw(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load(name: str) -> str:
    """The complete SQL text of one query, with included statements inlined."""
    return _INCLUDE.sub(lambda m: load(m.group(1)).strip(), _raw(name))


def oracle_queries() -> dict[str, str]:
    """Every query that has a SQL statement, by name."""
    names = sorted(
        e.name[:-4] for e in resources.files(__name__).iterdir() if e.name.endswith(".sql")
    )
    return {n: load(n) for n in names}
