"""Stored tables that are replaced as a whole, and the dimensions kept in them.

A :class:`StoredTable` is a folder with one version per delivery.  Readers get
the latest complete version, so a switch to a new version is atomic: a write
that was stopped leaves them on the version before it, and the next run writes
it again.  This suits tables that stay small beside the facts; those are kept
in parts by :mod:`storeledger.plans.batch`.

:class:`DimensionLoad` maintains the date and store dimension in such tables,
one delivery at a time, and :class:`CsvTables` loads store and sales tables from
plain files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.operators import dimensions as dims
from storeledger.operators import ingest, merge
from storeledger.plans.batch import FeedReader, feed_reader, hadoop_path, is_complete
from storeledger.schemas import (DATE_DIM_COLUMNS, SALES_FEED, SALES_KEY, STORE_DEPT_KEY, STORE_DIM_COLUMNS,
                                 STORE_FEED, STORE_TYPE_MAX_LEN)
from storeledger.session import new_run_dir
from storeledger.sources.files import read_typed


class StoredTable:
    """A table stored in complete versions, each named by the delivery it follows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def version(self) -> int | None:
        """The latest complete version; None if there is none yet."""
        folder, fs = hadoop_path(self.spark, self.path)
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return max((int(n.removeprefix("v=")) for n in names if is_complete(self.spark, f"{self.path}/{n}")),
                   default=None)

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version, by default of the latest complete one."""
        return self.spark.read.parquet(f"{self.path}/v={self.version() if version is None else version}")

    def replace(self, rows: DataFrame, t: int) -> DataFrame:
        """Replace the table by ``rows``, its state after delivery ``t``."""
        rows.write.mode("overwrite").parquet(f"{self.path}/v={t}")
        return self.read()

    def merge(self, times: Iterable[int], after: Callable[[DataFrame | None, int], DataFrame]) -> DataFrame:
        """Merge deliveries in time order and return the table.

        ``after(stored, t)`` gives the rows after delivery ``t``; ``stored`` is
        None for the first.  Deliveries up to the latest complete version were
        merged before and are left out, so running this again changes nothing.
        """
        last = self.version()
        for t in sorted(times):
            if last is None or t > last:
                self.replace(after(None if last is None else self.read(), t), t)
                last = t
        return self.read()


def store_ingested(rows: ingest.IngestResult, store_dir: str) -> DataFrame:
    """Store the accepted and the rejected rows of a feed, one folder per delivery, and return the accepted.

    A delivery that was stored before is replaced, others stay.
    """
    for name, part in (("accepted", rows.accepted), ("quarantine", rows.rejected)):
        (part.withColumn("t", F.unix_micros("loaded_at")).hint("rebalance", "t").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("t").parquet(f"{store_dir}/{name}"))
    # With its schema, since there are no files if nothing was accepted.
    return rows.accepted.sparkSession.read.schema(rows.accepted.schema).parquet(f"{store_dir}/accepted").drop("t")


class DimensionLoad:
    """The date and store dimension, merged delivery by delivery.

    With ``overwrite`` they are type-1 merges: changed attributes replace the
    stored ones.  Without it only unseen keys are inserted.  The accepted sales
    rows of every delivery are kept; a merge reads those of the dates that the delivery
    carries, not the whole table.
    """

    def __init__(self, spark: SparkSession, store_dir: str, read: FeedReader, overwrite: bool):
        self.spark = spark
        self.sales_path = f"{store_dir.rstrip('/')}/sales"
        self.date_dim = StoredTable(spark, f"{store_dir}/date_dim")
        self.store_dim = StoredTable(spark, f"{store_dir}/store_dim")
        self.raw_stores = StoredTable(spark, f"{store_dir}/raw_stores")
        self.read = read
        self.overwrite = overwrite

    def _sales(self, t: int) -> tuple[DataFrame, DataFrame]:
        """Accepted sales rows of delivery ``t``, and of all deliveries up to it."""
        path = f"{self.sales_path}/t={t}"
        if not is_complete(self.spark, path):
            ingest.ingest_sales(self.read("dept_sales", t)).accepted.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path), self.spark.read.parquet(self.sales_path).where(F.col("t") <= t).drop("t")

    def merge_dates(self, times: Iterable[int]) -> DataFrame:
        """The date dimension after the given deliveries."""
        def after(stored: DataFrame | None, t: int) -> DataFrame:
            delivered, sales = self._sales(t)
            dates = [r[0] for r in delivered.select("store_date").distinct().collect()]  # dates of one delivery
            merged = merge.latest_as_of(sales.where(F.col("store_date").isin(dates)), SALES_KEY)
            rows = dims.date_dim_rows(merged, t)
            if self.overwrite:
                return dims.date_dim_upsert(stored, rows, t)
            return dims.insert_new(stored, rows, ["date_id"])

        return self.date_dim.merge(times, after).select(DATE_DIM_COLUMNS)

    def merge_stores(self, times: Iterable[int]) -> DataFrame:
        """The store dimension after the given deliveries."""
        def after(stored: DataFrame | None, t: int) -> DataFrame:
            delivered, sales = self._sales(t)
            listed = ingest.ingest_stores(self.read("store_feed", t)).accepted
            stores = self.raw_stores.merge([t], lambda known, _: merge.upsert(known, listed, ["store_id"]))
            pairs, new = delivered.select(STORE_DEPT_KEY), listed
            if stored is not None:
                pairs = pairs.union(stored.select(STORE_DEPT_KEY))
                new = listed.join(stored, "store_id", "left_anti")
            # Earlier sales of a store count from when it is first listed.
            if not new.isEmpty():
                pairs = pairs.union(sales.join(new, "store_id", "left_semi").select(STORE_DEPT_KEY))
            rows = dims.store_dim_rows(pairs, stores, t)
            if self.overwrite:
                return dims.scd1_upsert(stored, rows, STORE_DEPT_KEY, ["store_type", "store_size"], t)
            return dims.insert_new(stored, rows, STORE_DEPT_KEY)

        return self.store_dim.merge(times, after).select(STORE_DIM_COLUMNS)


class CsvTables:
    """Typed store and sales tables loaded from comma-separated files.

    Both tables switch to a new load together, once both are written.  A value
    that doesn't fit fails the load and leaves the tables as they were.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.stores = StoredTable(spark, f"{store_dir}/stores")
        self.sales = StoredTable(spark, f"{store_dir}/sales")
        self.loads = StoredTable(spark, f"{store_dir}/loads")

    def load(self, stores_path: str, sales_path: str) -> None:
        """Replace both tables by the rows of the given files or folders."""
        load = (self.loads.version() or 0) + 1
        without_time = lambda schema: T.StructType([f for f in schema if f.name != "loaded_at"])
        self.stores.replace(read_typed(self.spark, stores_path, without_time(STORE_FEED),
                                       longest={"store_type": STORE_TYPE_MAX_LEN}), load)
        self.sales.replace(read_typed(self.spark, sales_path, without_time(SALES_FEED)), load)
        self.loads.replace(self.spark.createDataFrame([(stores_path, sales_path)], "stores string, sales string"), load)

    def sales_with_stores(self) -> DataFrame:
        """Each loaded sales row with the type and size of its store, NULL for an unlisted one."""
        load = self.loads.version()
        return self.sales.read(load).join(self.stores.read(load), "store_id", "left").select(
            *SALES_KEY, "weekly_sales", "isholiday", "store_type", "store_size")


def store_version(spark: SparkSession, table: str, rows: DataFrame, t: int) -> DataFrame:
    """Store a table's rows after delivery ``t`` in a new folder of the run."""
    return StoredTable(spark, new_run_dir(spark, table)).replace(rows, t)


def dimension_load(spark: SparkSession, feeds_dir: str, overwrite: bool) -> DimensionLoad:
    """Dimensions of the landed feeds, kept in a new folder of the run."""
    return DimensionLoad(spark, new_run_dir(spark, "dimensions"), feed_reader(spark, feeds_dir), overwrite)
