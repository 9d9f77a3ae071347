"""The incremental load: apply each delivery in turn to stored layer tables.

For every delivery time t, in order, the load

1. ingests the delivery's rows of the three feeds and stores rejected rows
   in a quarantine table,
2. merges them into the raw store, sales and feature tables,
3. applies the changed fact rows to the version history and the current
   fact,
4. inserts unseen keys into the date and store dimensions, and
5. replaces gold.

Work per delivery follows the size of the delivery, not of the tables: the
raw tables, the open history versions and the fact are partitioned by week
and only the weeks a delivery touches are rewritten (dynamic partition
overwrite); only fact keys whose sales or store-week features arrived are
compared; dimensions and closed versions only gain a folder per delivery;
gold is rebuilt from a latest-week table updated only for the store and
department pairs that gained a version.

Every step first stages its output under ``staging/t=<t>`` and marks it
complete, then copies it into place, so a load stopped half-way and run again
replays the same staged output instead of recomputing it from tables that
were already partly updated.  What it staged is removed when the delivery is
finished, except for the accepted rows.  A delivery is applied only if it is later than
the last delivery in ``delivery_log``, which is written last; after a stop
the load resumes with the first delivery not yet logged, and re-running a
finished delivery changes nothing.

A faulty delivery can be withdrawn later.  The accepted rows of every delivery
are kept, so the keys that it brought are computed anew from the other
deliveries, and only the weeks and delivery folders that hold them are
written again.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators import dimensions as dims
from storeledger.operators import gold as gold_ops
from storeledger.operators import history as hist
from storeledger.operators import ingest, merge
from storeledger.schemas import (DATE_DIM_COLUMNS, FACT_COLUMNS, HISTORY_COLUMNS,
                                 RAW_FEATURES_COLUMNS, RAW_SALES_COLUMNS, RAW_STORES_COLUMNS,
                                 SALES_KEY, STORE_DEPT_KEY, STORE_DIM_COLUMNS, STORE_WEEK_KEY)
from storeledger.session import remove_folder, temporary_table
from storeledger.sources.feeds import delivery_times, read_feed

LAYER_TABLES = ["raw_stores", "raw_sales", "raw_features", "date_dim", "store_dim",
                "fact_history", "fact", "gold"]

# Tables partitioned by week, with their column order.
WEEKLY = {"raw_sales": RAW_SALES_COLUMNS, "raw_features": RAW_FEATURES_COLUMNS,
          "history_open": HISTORY_COLUMNS, "fact": FACT_COLUMNS}

# Tables that gain one folder per delivery, with their column order.
PER_DELIVERY = {"history_closed": HISTORY_COLUMNS, "date_dim": DATE_DIM_COLUMNS,
                "store_dim": STORE_DIM_COLUMNS}

FeedReader = Callable[[str, int], DataFrame]


def feed_reader(spark: SparkSession, feeds_dir: str) -> FeedReader:
    """Read one delivery of a landed feed (the filter reaches the Parquet scan)."""
    return lambda name, t: read_feed(spark, feeds_dir, name, delivery=t)


def hadoop_path(spark: SparkSession, path: str):
    """A path on any Hadoop file system, and that file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = hadoop_path(spark, path)
    return fs.exists(hpath)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the write of a table to ``path`` ended."""
    return _exists(spark, f"{path}/_SUCCESS")


class DeliveryLoad:
    """Stored layer tables maintained one delivery at a time."""

    def __init__(self, spark: SparkSession, store_dir: str, read: FeedReader,
                 history_only: bool = False):
        self.spark = spark
        self.store_dir = store_dir.rstrip("/")
        self.read = read
        # Only the raw sales and feature tables, the history and the fact.
        self.history_only = history_only
        self._staged: list[str] = []  # by this load, and not needed once their delivery is finished

    # -- storage -----------------------------------------------------------
    def _path(self, table: str) -> str:
        return f"{self.store_dir}/{table}"

    def table(self, table: str) -> DataFrame:
        """A stored table as it stands after the last finished delivery."""
        if table == "fact_history":
            return self.table("history_closed").unionByName(self.table("history_open"))
        columns = WEEKLY.get(table) or PER_DELIVERY.get(table)
        if columns is None:
            return self.spark.read.parquet(self._path(table))
        # Declared, since a table partitioned by week has no file before its first row.
        schema = self.spark.read.parquet(self._path(f"schemas/{table}")).schema
        return self.spark.read.schema(schema).parquet(self._path(table)).select(columns)

    def _declare(self, df: DataFrame, table: str) -> None:
        """Store the columns of a table, as a table without rows, before its first write."""
        path = self._path(f"schemas/{table}")
        if not is_complete(self.spark, path):
            self.spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(path)

    def _stage(self, t: int, step: str, build: Callable[[], dict[str, DataFrame]],
               by_week: Collection[str] = ()) -> dict[str, DataFrame]:
        """Outputs of one step, computed once and kept under staging/t=<t>.

        In those named in ``by_week`` the rows of a week are brought together.
        """
        base = f"{self._path('staging')}/t={t}/{step}"
        names_path = f"{base}/_complete"
        if not _exists(self.spark, names_path):
            outputs = build()
            if step != "ingest":  # which withdrawals read
                self._staged.append(base)
            for name, df in outputs.items():
                df = df.hint("rebalance", "store_date") if name in by_week else df
                df.write.mode("overwrite").parquet(f"{base}/{name}")
            self.spark.createDataFrame([(n,) for n in outputs], "name string").write.mode(
                "overwrite").parquet(names_path)
        names = [r.name for r in self.spark.read.parquet(names_path).collect()]
        return {n: self.spark.read.parquet(f"{base}/{n}") for n in names}

    def _unstage(self) -> None:
        while self._staged:
            remove_folder(self.spark, self._staged.pop())

    def _replace_weeks(self, df: DataFrame, table: str) -> None:
        """Write ``df`` into the week partitions it covers; other weeks stay.

        The rows of a week should lie together in ``df``, so that its files don't
        grow with the number of tasks.
        """
        df = df.select(WEEKLY[table])
        self._declare(df, table)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("store_date").parquet(self._path(table)))

    def _add_delivery(self, df: DataFrame, table: str, t: int) -> None:
        """Rows a delivery adds, in the delivery's own folder (re-runs replace it)."""
        df = df.select(PER_DELIVERY[table])
        self._declare(df, table)
        df.write.mode("overwrite").parquet(f"{self._path(table)}/t={t}")

    def _replace(self, df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(self._path(table))

    def done(self) -> DataFrame | None:
        """Finished deliveries with the row counts of every table after each."""
        if not _exists(self.spark, self._path("delivery_log")):
            return None
        return self.spark.read.parquet(self._path("delivery_log"))

    def done_times(self) -> list[int]:
        d = self.done()
        if d is None:
            return []
        return sorted({r.t for r in d.select("t").distinct().collect()})

    # -- one delivery --------------------------------------------------------
    def apply(self, t: int) -> bool:
        """Apply delivery ``t``; False (and nothing written) if it is not later
        than the last finished delivery."""
        finished = self.done_times()
        if finished and t <= finished[-1]:
            return False
        first = not finished
        now = F.timestamp_micros(F.lit(t))

        def ingested(stored: ingest.Store):
            sales = ingest.ingest_sales(self.read("dept_sales", t), stored)
            features = ingest.ingest_features(self.read("feature_lines", t), stored)
            fversions, conflicts = merge.feature_versions(features.accepted, stored)
            rejected = sales.rejected.unionByName(features.rejected)
            out = {"sales": sales.accepted, "features": fversions, "conflicts": conflicts}
            if not self.history_only:
                stores = ingest.ingest_stores(self.read("store_feed", t))
                rejected = stores.rejected.unionByName(rejected)
                out["stores"] = stores.accepted
            out["rejected"] = rejected
            return out

        with ExitStack() as tables:
            delta = self._stage(t, "ingest", lambda: ingested(
                lambda df: tables.enter_context(temporary_table(df, "ingest"))), by_week=["sales"])
        delta["rejected"].write.mode("overwrite").parquet(f"{self._path('quarantine')}/t={t}")
        delta["conflicts"].write.mode("overwrite").parquet(f"{self._path('feature_conflicts')}/t={t}")
        sales_d, feats_d = delta["sales"], delta["features"]
        weeks = sales_d.select("store_date").union(feats_d.select("store_date")).distinct()

        def raw():
            out = {}
            for table, rows, key in (("raw_sales", sales_d, SALES_KEY),
                                     ("raw_features", feats_d, STORE_WEEK_KEY)):
                old = self.table(table).join(weeks, "store_date", "left_semi")
                out[table] = merge.upsert(old, rows.select(WEEKLY[table]), key)
            if not self.history_only:
                stores_d, old = delta["stores"].select(RAW_STORES_COLUMNS), self.table("raw_stores")
                out["raw_stores"] = merge.upsert(old, stores_d, ["store_id"])
                out["new_stores"] = stores_d.join(old, "store_id", "left_anti").select("store_id")
            return out

        if first:  # the delivery is the whole table
            raw_w = {"raw_sales": sales_d, "raw_features": feats_d.hint("rebalance", "store_date")}
            if not self.history_only:
                raw_w |= {"raw_stores": delta["stores"].select(RAW_STORES_COLUMNS),
                          "new_stores": delta["stores"].select("store_id")}
        else:
            raw_w = self._stage(t, "raw", raw, by_week=["raw_sales", "raw_features"])
        h = self._first_history(t, sales_d, feats_d) if first else self._next_history(t, delta, raw_w, weeks)
        self._replace_weeks(raw_w["raw_sales"], "raw_sales")
        self._replace_weeks(raw_w["raw_features"], "raw_features")
        self._add_delivery(h["closed"], "history_closed", t)
        self._replace_weeks(h["open_weeks"], "history_open")
        self._replace_weeks(hist.current_fact(h["open_weeks"]), "fact")

        if not self.history_only:
            self._replace(raw_w["raw_stores"], "raw_stores")

            def dimensions():
                raw_sales, raw_stores = self.table("raw_sales"), self.table("raw_stores")
                # A date enters the date dimension with all its merged rows,
                # which as of now all come from this delivery.
                new_dates = sales_d.select("store_date").distinct()
                if not first:
                    new_dates = new_dates.join(self.table("date_dim"), "store_date", "left_anti")
                date_rows = dims.date_dim_rows(raw_sales.join(new_dates, "store_date", "left_semi"), t)
                # Pairs become eligible when their sales arrive or their store
                # is listed for the first time.
                pairs = sales_d.select(*STORE_DEPT_KEY).union(
                    raw_sales.join(raw_w["new_stores"], "store_id", "left_semi")
                    .select(*STORE_DEPT_KEY)).distinct()
                if not first:
                    pairs = pairs.join(self.table("store_dim").select(*STORE_DEPT_KEY),
                                       STORE_DEPT_KEY, "left_anti")
                store_rows = pairs.join(raw_stores.select("store_id", "store_type", "store_size"),
                                        "store_id").select("store_id", "dept_id", "store_type", "store_size",
                                                           now.alias("insert_date"), now.alias("update_date"))
                # The latest week of a store and department can only move for
                # keys that opened a version now.
                opened = hist.current_fact(h["open_weeks"].where(F.col("valid_from") == now))
                if first:
                    latest = gold_ops.latest_fact(opened)
                else:
                    old = self.table("latest_fact").join(opened.select(*SALES_KEY), SALES_KEY, "left_anti")
                    latest = gold_ops.latest_fact(old.unionByName(opened))
                return {"date_rows": date_rows, "store_rows": store_rows, "latest_fact": latest}

            d = self._stage(t, "dimensions", dimensions)
            self._add_delivery(d["date_rows"], "date_dim", t)
            self._add_delivery(d["store_rows"], "store_dim", t)
            self._replace(d["latest_fact"], "latest_fact")
            gold = self._stage(t, "gold", lambda: {"gold": gold_ops.gold(
                self.table("latest_fact"), gold_ops.large_stores(self.table("store_dim")),
                self.table("date_dim"))})
            self._replace(gold["gold"], "gold")

        names = LAYER_TABLES if not self.history_only else ["raw_sales", "raw_features",
                                                            "fact_history", "fact"]
        counts = None
        for name in names:
            c = self.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(t).alias("t"), F.lit(name).alias("table_name"), "row_count")
            counts = c if counts is None else counts.unionByName(c)
        # Logging the delivery is the last write of the delivery.
        counts.write.mode("overwrite").parquet(f"{self._path('delivery_log')}/d={t}")
        self._unstage()
        return True

    def _first_history(self, t: int, sales: DataFrame, features: DataFrame) -> dict[str, DataFrame]:
        """The history after the first delivery, in which every key is new."""
        def history():
            opened = hist.scd2_init(hist.fact_source(sales, features, t), t)
            return {"closed": opened.limit(0), "open_weeks": opened}

        return self._stage(t, "history", history, by_week=["open_weeks"])

    def _next_history(self, t: int, delta: dict[str, DataFrame], raw: dict[str, DataFrame],
                      weeks: DataFrame) -> dict[str, DataFrame]:
        """The versions that a later delivery closes, and all open ones of its weeks.

        Only fact keys whose source row may have changed are compared: those
        delivered now and those of store-weeks whose features were delivered
        now.  They are few beside the tables, so they are stored first, and the
        open versions of all others are read once and passed on.
        """
        store_weeks = delta["features"].select(*STORE_WEEK_KEY)
        keys = self._stage(t, "touched", lambda: {"keys": delta["sales"].select(*SALES_KEY).union(
            raw["raw_sales"].join(store_weeks, STORE_WEEK_KEY, "left_semi").select(*SALES_KEY)).distinct()})["keys"]
        open_weeks = self.table("history_open").join(weeks, "store_date", "left_semi")
        before = self._stage(t, "compared", lambda: {
            "open": open_weeks.join(keys, SALES_KEY, "left_semi"),
            "source": hist.fact_source(raw["raw_sales"].join(keys, SALES_KEY, "left_semi"), raw["raw_features"], t)})

        def history():
            applied = hist.scd2_apply(before["open"], before["source"], t)
            return {"closed": applied.where(F.col("valid_to").isNotNull()),
                    "open_weeks": open_weeks.join(keys, SALES_KEY, "left_anti").unionByName(
                        applied.where(F.col("valid_to").isNull()))}

        return self._stage(t, "history", history, by_week=["open_weeks"])

    # -- withdrawing a delivery ------------------------------------------------
    def withdrawn(self) -> list[int]:
        """The deliveries that were withdrawn."""
        path = self._path("withdrawn")
        return sorted(r.t for r in self.spark.read.parquet(path).collect()) if _exists(self.spark, path) else []

    def _delivered(self, rows: str, times: list[int]) -> DataFrame:
        """The accepted rows of some deliveries, as they were kept when those were applied."""
        schema = self.spark.read.parquet(f"{self._path('staging')}/t={self.done_times()[0]}/ingest/{rows}").schema
        paths = [f"{self._path('staging')}/t={t}/ingest/{rows}" for t in times]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _changed_folders(self, table: str, keys: list[str], touched: DataFrame, rows: DataFrame, t: int,
                         weeks: list | None = None) -> dict[str, DataFrame]:
        """What to write to replace the rows of the ``touched`` keys by ``rows``.

        That is the whole content of the folders that hold or get such rows,
        and the list of those that no row is left in.  Rows of a table with one folder per
        delivery go to the folder of ``t``.  ``weeks`` are those that touched keys belong to.
        """
        folder = "store_date" if table in WEEKLY else "t"
        old = self.spark.read.schema(self.table(table).withColumn("t", F.lit(0).cast("long")).schema if folder == "t"
                                     else self.table(table).schema).parquet(self._path(table))
        if weeks is not None and folder == "store_date":
            old = old.where(F.col("store_date").isin(weeks))
        new = rows.select(WEEKLY.get(table) or [*PER_DELIVERY[table], F.lit(t).cast("long").alias("t")])
        hit = old.join(touched, keys, "left_semi").select(folder).union(new.select(folder)).distinct()
        content = old.join(F.broadcast(hit), folder, "left_semi").join(touched, keys, "left_anti").unionByName(new)
        return {table: content, f"{table}_emptied": hit.join(content.select(folder).distinct(), folder, "left_anti")}

    def _replace_folders(self, staged: dict[str, DataFrame], table: str) -> None:
        folder = "store_date" if table in WEEKLY else "t"
        (staged[table].hint("rebalance", folder).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(folder).parquet(self._path(table)))
        for row in staged[f"{table}_emptied"].collect():  # weeks or deliveries of one withdrawal
            staged[table].drop(folder).limit(0).write.mode("overwrite").parquet(f"{self._path(table)}/{folder}={row[0]}")

    def withdraw(self, t: int) -> bool:
        """Bring every table to the state it would have if delivery ``t`` had never arrived.

        Amounts that it replaced return, unless a later delivery replaced
        them too.  Later loads don't apply it again.  False (and nothing
        written) if no such delivery was applied or it was withdrawn before.  A withdrawal that was stopped is
        ended by calling this again; do so before the next delivery is applied.
        """
        gone = self.withdrawn()
        if t not in self.done_times() or t in gone:
            return False
        others = [u for u in self.done_times() if u != t and u not in gone]
        sales_t, features_t = self._delivered("sales", [t]), self._delivered("features", [t])
        weeks = [r[0] for r in sales_t.select("store_date").union(features_t.select("store_date")).distinct().collect()]
        in_weeks = F.col("store_date").isin(weeks)
        sales, features = self._delivered("sales", others), self._delivered("features", others)

        def facts():
            # The fact keys of its sales, and those of the store-weeks of its features.
            store_weeks = features_t.select(STORE_WEEK_KEY).distinct()
            keys = sales_t.select(SALES_KEY).union(
                sales.where(in_weeks).join(store_weeks, STORE_WEEK_KEY, "left_semi").select(SALES_KEY)).distinct()
            return {"keys": keys, "store_weeks": store_weeks}

        touched = self._stage(t, "withdrawn-keys", facts)
        keys, store_weeks = touched["keys"], touched["store_weeks"]

        def history():
            own_sales = sales.where(in_weeks).join(keys, SALES_KEY, "left_semi")
            own_features = features.where(in_weeks).join(
                keys.select(STORE_WEEK_KEY).union(store_weeks).distinct(), STORE_WEEK_KEY, "left_semi")
            return {"history": hist.history_over_deliveries(own_sales, own_features),
                    "raw_sales": merge.latest_as_of(own_sales, SALES_KEY),
                    "raw_features": merge.latest_as_of(own_features.join(store_weeks, STORE_WEEK_KEY, "left_semi"),
                                                       STORE_WEEK_KEY)}

        new = self._stage(t, "withdrawn-history", history)

        def folders():
            opened = new["history"].where("valid_to is null")
            change = lambda table, by, those, rows: self._changed_folders(table, by, those, rows, t, weeks)
            return (change("raw_sales", SALES_KEY, keys, new["raw_sales"])
                    | change("raw_features", STORE_WEEK_KEY, store_weeks, new["raw_features"])
                    | change("history_open", SALES_KEY, keys, opened)
                    | change("fact", SALES_KEY, keys, hist.current_fact(opened))
                    | change("history_closed", SALES_KEY, keys, new["history"].where("valid_to is not null")))

        changed = self._stage(t, "withdrawn-facts", folders)
        for table in ("raw_sales", "raw_features", "history_open", "fact", "history_closed"):
            self._replace_folders(changed, table)
        if not self.history_only:
            self._withdraw_from_dimensions(t, sales_t, sales, others, keys)
        self.spark.createDataFrame([(t,)], "t long").write.mode("append").parquet(self._path("withdrawn"))
        self._unstage()
        return True

    def _withdraw_from_dimensions(self, t: int, sales_t: DataFrame, sales: DataFrame, others: list[int],
                                  keys: DataFrame) -> None:
        """The part of a withdrawal after the fact: stores, dimensions and gold."""
        stores_t, stores = self._delivered("stores", [t]), self._delivered("stores", others)

        def dimensions():
            # Rows entered before the delivery don't depend on it.
            since = F.col("insert_date") >= F.timestamp_micros(F.lit(t))
            dates = (self.table("date_dim").where(since).select("store_date")
                     .join(sales_t, "store_date", "left_semi").distinct())
            entered = self.table("store_dim").where(since).select(STORE_DEPT_KEY)
            pairs = (entered.join(sales_t, STORE_DEPT_KEY, "left_semi")
                     .union(entered.join(stores_t, "store_id", "left_semi")).distinct())
            own = stores_t.select("store_id").distinct()
            raw_stores = merge.latest_as_of(stores.join(own, "store_id", "left_semi"), ["store_id"])
            return (self._changed_folders("date_dim", ["store_date"], dates, dims.date_dim_incremental_over_deliveries(
                        sales.join(F.broadcast(dates), "store_date", "left_semi")), t)
                    | self._changed_folders("store_dim", STORE_DEPT_KEY, pairs, dims.store_dim_incremental_over_deliveries(
                        sales.join(pairs, STORE_DEPT_KEY, "left_semi"), stores), t)
                    | {"raw_stores": self.table("raw_stores").join(own, "store_id", "left_anti")
                       .unionByName(raw_stores.select(RAW_STORES_COLUMNS))})

        changed = self._stage(t, "withdrawn-dimensions", dimensions)
        self._replace_folders(changed, "date_dim")
        self._replace_folders(changed, "store_dim")
        self._replace(changed["raw_stores"], "raw_stores")

        def gold():
            pairs = keys.select(STORE_DEPT_KEY).distinct()
            latest = self.table("latest_fact").join(pairs, STORE_DEPT_KEY, "left_anti").unionByName(
                gold_ops.latest_fact(self.table("fact").join(pairs, STORE_DEPT_KEY, "left_semi")))
            return {"latest_fact": latest, "gold": gold_ops.gold(
                latest, gold_ops.large_stores(self.table("store_dim")), self.table("date_dim"))}

        final = self._stage(t, "withdrawn-gold", gold)
        self._replace(final["latest_fact"], "latest_fact")
        self._replace(final["gold"], "gold")

    def run(self, times: list[int]) -> list[int]:
        """Apply the given deliveries in time order; returns those applied now."""
        return [t for t in sorted(times) if self.apply(t)]

    def counts(self) -> DataFrame:
        """One row per finished delivery and table with the table's row count."""
        d = self.done()
        if d is None:
            return self.spark.createDataFrame([], "loaded_at timestamp, table_name string, row_count bigint")
        return d.select(F.timestamp_micros("t").alias("loaded_at"), "table_name",
                        F.col("row_count").cast("bigint"))


def run_batch_load(spark: SparkSession, feeds_dir: str, store_dir: str,
                   until: int | None = None) -> DeliveryLoad:
    """Apply every landed delivery (optionally only those up to ``until``)."""
    read = feed_reader(spark, feeds_dir)
    times = delivery_times(*[read_feed(spark, feeds_dir, n)
                             for n in ("store_feed", "dept_sales", "feature_lines")])
    if until is not None:
        times = [t for t in times if t <= until]
    load = DeliveryLoad(spark, store_dir, read)
    load.run(times)
    return load
