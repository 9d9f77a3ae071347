"""Reference SQL (DuckDB) for the published tables, used to test the jobs.

Each ``sql/<name>.sql`` holds the final select of one table; the shared steps
in ``sql/layers.sql`` are prepended as common table expressions.  The queries
read the feeds as views named ``store_feed``, ``dept_sales`` and
``feature_lines``.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("storeledger.plans") / "sql"


def reference_names() -> list[str]:
    return sorted(p.name[:-4] for p in _SQL.iterdir()
                  if p.name.endswith(".sql") and p.name != "layers.sql")


def reference_sql(name: str) -> str:
    """The complete DuckDB statement computing table ``name`` from the feeds."""
    layers = (_SQL / "layers.sql").read_text()
    body = (_SQL / f"{name}.sql").read_text()
    layers = "\n".join(l for l in layers.splitlines() if not l.startswith("--"))
    body = "\n".join(l for l in body.splitlines() if not l.startswith("--"))
    return f"WITH {layers.strip()}\n{body.strip()}\n"
