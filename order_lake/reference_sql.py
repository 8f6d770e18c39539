"""Reference SQL: DuckDB statements that state what some reports return.

Each ``<report>.sql`` file sits beside the operator module that computes the
report and reads the engine's tables as views named after them. The tests run
each statement in DuckDB over the same Parquet tables and compare results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Report name -> SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
