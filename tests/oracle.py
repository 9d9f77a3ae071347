"""Compare a Spark result with the library's DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import tempfile
from collections import Counter

import duckdb

from storeledger.plans.reference_sql import reference_sql

FEEDS = ("store_feed", "dept_sales", "feature_lines")


def duckdb_rows(feeds_dir: str, name: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("SET memory_limit = '4GB'")
    con.execute(f"SET temp_directory = '{tempfile.mkdtemp(prefix='duckdb-')}'")
    con.execute("SET max_temp_directory_size = '2GB'")
    for f in FEEDS:
        con.execute(f"CREATE VIEW {f} AS SELECT * FROM read_parquet('{feeds_dir}/{f}.parquet')")
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.10g}") if v != v.to_integral_value() or abs(v) > 2**53 else int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalize(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _same_but_for_rounding(got, expected) -> bool:
    """Whether rows are equal when their floating-point numbers may differ by one in ten billion."""
    split = lambda r: ([repr(_norm(v)) for v in r if not isinstance(v, float)], [v for v in r if isinstance(v, float)])
    pairs = zip(sorted(map(split, got)), sorted(map(split, expected)))
    return len(got) == len(expected) and all(
        a == b and len(x) == len(y) and all(math.isclose(u, v, rel_tol=1e-10) for u, v in zip(x, y))
        for (a, x), (b, y) in pairs)


def compare(spark_df, feeds_dir: str, name: str):
    """Return (ok, message) comparing rows as multisets, columns by position."""
    cols, expected = duckdb_rows(feeds_dir, name)
    got_cols = spark_df.columns
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        return False, f"columns differ: spark {got_cols} vs sql {cols}"
    rows = [tuple(r) for r in spark_df.collect()]
    got, exp = normalize(rows), normalize(expected)
    if got == exp or _same_but_for_rounding(rows, expected):
        return True, f"{sum(exp.values())} rows"
    missing = list((exp - got).items())[:3]
    extra = list((got - exp).items())[:3]
    return False, (f"spark {sum(got.values())} rows, sql {sum(exp.values())}; "
                   f"only in sql {missing}; only in spark {extra}")
