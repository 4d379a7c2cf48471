"""Reference SQL kept beside the reports as an independent statement of their results.

Each ``<name>.sql`` file in this folder (and its sub-folders, and beside the
streaming feeds) computes what report ``name`` returns
for its default parameters, in plain SQL over views named after the source
tables. Tests run it with DuckDB and compare the rows with the Spark plan.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_STREAMING = _HERE.parent / "streaming"


def _files() -> dict[str, Path]:
    found = {p.stem: p for p in _HERE.rglob("*.sql")}
    found.update({p.stem: p for p in _STREAMING.glob("*.sql")})
    return found


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(_files())


def text(name: str) -> str:
    """The reference SQL of one query."""
    return _files()[name].read_text()
