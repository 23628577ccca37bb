"""DuckDB statements of what the jobs return, used to test them.

Each ``<job name>.sql`` file in this folder states one job's result over the
raw tables (registered under their own names).  A file may reuse another with
an include marker ``{{name}}``, replaced by that file's text, so the arrivals
cleaning is written once.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{\s*([a-z0-9_]+)\s*\}\}")


def reference_sql(name: str) -> str:
    """The expanded SQL text of ``<name>.sql``."""
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)).rstrip().rstrip(";") + ")", text)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql_all() -> dict[str, str]:
    return {name: reference_sql(name) for name in reference_sql_names()}
