"""DuckDB statements that state what a query returns, for testing.

Each ``<name>.sql`` file sits in the ``sql`` folder beside the operators it
checks and reads the landed tables as views named ``feed_posts``,
``geo_lines`` and ``review_lines``.  They are specifications, not the
implementation: the jobs themselves run on Spark.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = [_ROOT / "operators" / "sql"]


def available() -> list[str]:
    """Names of all queries that have a DuckDB statement."""
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))


def sql_for(name: str) -> str:
    """The DuckDB statement for query ``name``."""
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)
