"""Reference SQL for the jobs, for DuckDB over the same tables.

Each query's SQL lives in ``sql/<name>.sql`` beside this module and states
its result independently of the Spark code (tables are registered as views
under their names).  Shared CTE fragments are pulled in with a line
``-- @include <fragment>``; a fragment is a file ``sql/_<fragment>.sql``.
Timestamps are returned as UTC wall-clock values without a zone.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DIR = Path(__file__).with_name("sql")


@cache
def _text(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name`` with fragments expanded."""
    out = []
    for line in _text(name).splitlines():
        stripped = line.strip()
        if stripped.startswith("-- @include "):
            out.append(reference_sql("_" + stripped.split()[-1]))
        else:
            out.append(line)
    return "\n".join(out)


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))
