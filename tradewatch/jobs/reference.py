"""Reference SQL of the jobs, as text for DuckDB over the stored tables registered as views.

Each ``sql/<job>.sql`` states a job's whole result; ``sql/<job>.partial.sql`` states the exactly
defined columns of a job whose other columns (such as free-text verdicts or model scores) are not
fixed. Tests compare every job with its SQL.
"""

from __future__ import annotations

from importlib import resources


def _load(partial: bool) -> dict[str, str]:
    out: dict[str, str] = {}
    for entry in resources.files("tradewatch.jobs").joinpath("sql").iterdir():
        name = entry.name
        if not name.endswith(".sql"):
            continue
        is_partial = name.endswith(".partial.sql")
        if is_partial != partial:
            continue
        out[name.removesuffix(".partial.sql").removesuffix(".sql")] = entry.read_text()
    return out


def reference_sql() -> dict[str, str]:
    """Job name to SQL stating its whole result."""
    return _load(partial=False)


def partial_reference_sql() -> dict[str, str]:
    """Job name to SQL stating the exactly defined columns of its result."""
    return _load(partial=True)
