"""Readers for the landed feeds.

Each feed is one Parquet dataset (a file or a directory of files) holding the
union of its weekly deliveries; ``loaded_at`` tells the delivery of a row.
The readers check the stored schema against the declared one and fail on any
other layout instead of guessing; they never infer types from data.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.functions.columns import ts_value
from storeledger.schemas import FEATURE_LINES, SALES_FEED, STORE_FEED
from storeledger.session import bound_shuffles, bound_splits

FEEDS = {
    "store_feed": STORE_FEED,
    "dept_sales": SALES_FEED,
    "feature_lines": FEATURE_LINES,
}


class SchemaMismatch(ValueError):
    """A landed feed does not have the declared columns and types."""


def feed_path(feeds_dir: str, name: str) -> str:
    return f"{feeds_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> None:
    found = {f.name.lower(): f.dataType for f in df.schema.fields}
    wanted = {f.name.lower(): f.dataType for f in declared.fields}
    if set(found) != set(wanted):
        raise SchemaMismatch(
            f"{name}: expected columns {sorted(wanted)}, found {sorted(found)}")
    for col_name, dtype in wanted.items():
        if found[col_name] != dtype:
            raise SchemaMismatch(f"{name}.{col_name}: expected {dtype.simpleString()}, "
                                 f"found {found[col_name].simpleString()}")


def read_feed(spark: SparkSession, feeds_dir: str, name: str,
              delivery=None) -> DataFrame:
    """Read one feed, optionally only the rows of one delivery time.

    The delivery filter is a plain predicate on ``loaded_at`` and reaches the
    Parquet scan as a pushed filter.
    """
    declared = FEEDS[name]
    bound_splits(spark)
    df = spark.read.parquet(feed_path(feeds_dir, name))
    bound_shuffles(spark, feed_path(feeds_dir, name))
    check_schema(df, declared, name)
    df = df.select([F.col(f.name) for f in declared.fields])
    if delivery is not None:
        df = df.where(F.col("loaded_at") == ts_value(delivery))
    return df


def read_feeds(spark: SparkSession, feeds_dir: str, delivery=None) -> dict[str, DataFrame]:
    return {name: read_feed(spark, feeds_dir, name, delivery) for name in FEEDS}


def deliveries(*feeds: DataFrame) -> DataFrame:
    """Distinct delivery times over the given feeds, one row each."""
    times = [f.select("loaded_at") for f in feeds]
    out = times[0]
    for t in times[1:]:
        out = out.unionByName(t)
    return out.distinct()


def delivery_times(*feeds: DataFrame) -> list:
    """Delivery times in order, as epoch microseconds.

    Deliveries are weekly, so this list stays small; it drives the order in
    which incremental loads apply them.
    """
    rows = deliveries(*feeds).select(F.unix_micros("loaded_at").alias("t")).orderBy("t").collect()
    return [r.t for r in rows]


def micros(instant: str) -> int:
    """Microseconds since 1970 of an instant in UTC, which is how deliveries are named."""
    return int(datetime.fromisoformat(instant).replace(tzinfo=timezone.utc).timestamp()) * 1_000_000
