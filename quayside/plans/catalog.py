"""Every named job of the library, by name."""

from __future__ import annotations

from pathlib import Path

from quayside.plans import backtests, calls, experiments, feeds, forecasting, instances, planning, port_days, tracks, waits
from quayside.streaming import feed_snapshots, status_board

_MODULES = [calls, instances, waits, experiments, feeds, planning, forecasting, backtests, tracks, port_days, feed_snapshots, status_board]


def job(name: str):
    for m in _MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


SQL_DIR = Path(__file__).resolve().parent / "sql"


def reference_sql() -> dict[str, str]:
    """SQL statements (DuckDB, tables as views) stating what some jobs return."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
