"""Data-quality checks on the modelled tables.

Each row-level check returns the offending rows (empty means pass).  The
suite returns one row of failure counts per declared check, computing all
not-null counts of a table in a single aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators.gold import DATE_DIM_BROADCAST_MAX_ROWS, bounded_broadcast
from storeledger.schemas import ACCEPTED_STORE_TYPES

# The seven declared not-null checks, as (table, column).
NOT_NULL_CHECKS = [
    ("date_dim", "date_id"),
    ("date_dim", "store_date"),
    ("store_dim", "store_id"),
    ("store_dim", "dept_id"),
    ("fact", "store_id"),
    ("fact", "dept_id"),
    ("fact", "store_date"),
]


def null_counts(tables: dict[str, DataFrame], checks=NOT_NULL_CHECKS) -> DataFrame:
    """table_name, column_name, failures for each not-null check (0 = pass)."""
    out = None
    for table in dict.fromkeys(t for t, _ in checks):
        cols = [c for t, c in checks if t == table]
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        part = counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, failures)").select(
            F.lit(table).alias("table_name"), "column_name", F.col("failures").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_keys(df: DataFrame, keys: list[str], skip_null: bool = False) -> DataFrame:
    """Key values occurring in two or more rows, with their row count.

    Grouping compares NULL equal to NULL; ``skip_null`` ignores rows with a
    NULL key part.
    """
    if skip_null:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def orphans(child: DataFrame, parent: DataFrame, keys: list[str], parent_name: str,
            out_cols: list[str], broadcast_max_rows: int | None = None) -> DataFrame:
    """Child rows with non-NULL keys and no parent row with equal keys."""
    c = child
    for k in keys:
        c = c.where(F.col(k).isNotNull())
    p = parent.select(*keys)
    if broadcast_max_rows is not None:
        p = bounded_broadcast(p.distinct(), broadcast_max_rows)
    return c.join(p, keys, "left_anti").select(*out_cols, F.lit(parent_name).alias("missing_parent"))


def fact_orphans(fact: DataFrame, store_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Fact rows missing their store-dimension or date-dimension row."""
    cols = ["store_id", "dept_id", "store_date"]
    return orphans(fact, store_dim, ["store_id", "dept_id"], "store_dim", cols).unionByName(
        orphans(fact, date_dim, ["store_date"], "date_dim", cols,
                broadcast_max_rows=DATE_DIM_BROADCAST_MAX_ROWS))


def accepted_values(df: DataFrame, column: str, values=ACCEPTED_STORE_TYPES) -> DataFrame:
    """Rows whose non-NULL ``column`` is not exactly one of ``values``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def check_suite(spark: SparkSession, date_dim: DataFrame, store_dim: DataFrame,
                fact: DataFrame) -> DataFrame:
    """One row per declared check: table_name, column_name, check_name, failures."""
    nn = null_counts({"date_dim": date_dim, "store_dim": store_dim, "fact": fact}).select(
        "table_name", "column_name", F.lit("not_null").alias("check_name"), "failures")

    def count_row(df: DataFrame, table: str, column: str, check: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(check).alias("check_name"), "failures")

    orph = fact_orphans(fact, store_dim, date_dim)
    rows = [
        count_row(duplicate_keys(date_dim, ["date_id"], skip_null=True), "date_dim", "date_id", "unique"),
        count_row(duplicate_keys(fact, ["store_id", "dept_id", "store_date"]), "fact",
                  "store_id,dept_id,store_date", "unique"),
        count_row(orph.where(F.col("missing_parent") == "store_dim"), "fact", "store_id,dept_id",
                  "relationships"),
        count_row(orph.where(F.col("missing_parent") == "date_dim"), "fact", "store_date",
                  "relationships"),
        count_row(accepted_values(store_dim, "store_type"), "store_dim", "store_type", "accepted_values"),
    ]
    out = nn
    for r in rows:
        out = out.unionByName(r)
    return out
