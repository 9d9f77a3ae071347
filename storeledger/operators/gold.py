"""The reduced gold table, the unreduced star and report preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.columns import holiday_label
from storeledger.schemas import GOLD_COLUMNS, LARGE_STORE_MIN_SIZE, STORE_DEPT_KEY


def latest_per_key(df: DataFrame, keys: list[str], order_by: str, *tie_breakers: str) -> DataFrame:
    """Row 1 per key, newest ``order_by`` first (NULLs last).

    Filtering directly on the row number lets the optimizer keep only the top
    row per key on both sides of the shuffle.
    """
    order = [F.col(order_by).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_breakers]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_fact(fact: DataFrame) -> DataFrame:
    """The latest week of every store and department."""
    return latest_per_key(fact, STORE_DEPT_KEY, "store_date")


def large_stores(store_dim: DataFrame, min_size: int = LARGE_STORE_MIN_SIZE) -> DataFrame:
    """Distinct store-department rows of stores at or above ``min_size``."""
    return (store_dim.where(F.col("store_size") >= min_size)
            .select("store_id", "dept_id", "store_type", "store_size").distinct())


# Largest date dimension shipped whole to every task (rows).  One row per
# sales date and flag is about 160 rows a year, so real dimensions stay far
# below this; past it the planner's own join choice applies.
DATE_DIM_BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows``."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def _with_holiday(df: DataFrame, date_dim: DataFrame) -> DataFrame:
    dates = bounded_broadcast(date_dim.select("store_date", "isholiday"),
                              DATE_DIM_BROADCAST_MAX_ROWS)
    return df.join(dates, "store_date", "left")


def gold(latest: DataFrame, large: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Latest week per store and department of large stores, with store
    attributes and the holiday flag text (NULL when the date is unknown, two
    rows when a date carries two flags)."""
    j = latest.join(large.select("store_id", "dept_id", "store_type", "store_size"), STORE_DEPT_KEY)
    return _with_holiday(j, date_dim).select(GOLD_COLUMNS)


def sales_star(fact: DataFrame, store_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """The whole fact joined to both dimensions, with gold's columns."""
    j = fact.join(store_dim.select("store_id", "dept_id", "store_type", "store_size"), STORE_DEPT_KEY)
    return _with_holiday(j, date_dim).select(GOLD_COLUMNS)


def prepare_reporting(df: DataFrame) -> DataFrame:
    """Add calendar year, month and month abbreviation; relabel the holiday
    flag as 'Holiday' / 'Non-Holiday' (NULL otherwise)."""
    cols = [holiday_label("isholiday").alias("isholiday") if c == "isholiday" else F.col(c)
            for c in df.columns]
    return df.select(*cols, F.year("store_date").alias("year"), F.month("store_date").alias("month"),
                     F.date_format("store_date", "MMM").alias("month_name"))
