"""Every modelled layer as of the latest delivery, as one lazy plan.

``Layers`` reads the three feeds once per job and exposes each table
(ingest results, merged raw tables, dimensions, history, fact, gold, star) as
a DataFrame.  Tables that describe the state "after applying every delivery
in order" are computed directly from the accepted rows of all deliveries,
which gives the same rows as the stored incremental load
(:mod:`storeledger.plans.batch`) without replaying it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from storeledger.operators import dimensions as dims
from storeledger.operators import gold as gold_ops
from storeledger.operators import history as hist
from storeledger.operators import ingest, merge
from storeledger.schemas import SALES_KEY, STORE_WEEK_KEY
from storeledger.session import materialize
from storeledger.sources.feeds import delivery_times, read_feed


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the scan yields fewer splits than cores.

    Large inputs arrive as many splits and are left alone; a feed landed as a
    few large files would otherwise be parsed by one or two tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class Layers:
    def __init__(self, spark: SparkSession, feeds_dir: str):
        self.spark = spark
        self.feeds_dir = feeds_dir

    # -- feeds -------------------------------------------------------------
    @cached_property
    def store_feed(self) -> DataFrame:
        return read_feed(self.spark, self.feeds_dir, "store_feed")

    @cached_property
    def dept_sales(self) -> DataFrame:
        return read_feed(self.spark, self.feeds_dir, "dept_sales")

    @cached_property
    def feature_lines(self) -> DataFrame:
        return read_feed(self.spark, self.feeds_dir, "feature_lines")

    def deliveries(self, *names: str) -> list[int]:
        """Delivery times (epoch microseconds) found in the named feeds."""
        names = names or ("store_feed", "dept_sales", "feature_lines")
        return delivery_times(*[getattr(self, n) for n in names])

    # -- ingest ------------------------------------------------------------
    @cached_property
    def stores_in(self) -> ingest.IngestResult:
        return ingest.ingest_stores(self.store_feed)

    @cached_property
    def sales_in(self) -> ingest.IngestResult:
        return ingest.ingest_sales(self.dept_sales)

    @cached_property
    def sales_versions(self) -> DataFrame:
        # Stored once per job: the merge, both dimensions and the history read
        # different columns of them, and would each ingest the feed again.
        return materialize(self.sales_in.accepted, "sales-versions")

    @cached_property
    def features_in(self) -> ingest.IngestResult:
        return ingest.ingest_features(spread(self.feature_lines))

    @cached_property
    def _feature_versions(self):
        return merge.feature_versions(self.features_in.accepted)

    @cached_property
    def feature_versions(self) -> DataFrame:
        # Stored once per job, since parsing the lines is the costly part.
        return materialize(self._feature_versions[0], "feature-versions")

    @property
    def feature_conflicts(self) -> DataFrame:
        return self._feature_versions[1]

    # -- merged raw tables -------------------------------------------------
    def merged_stores(self, as_of=None) -> DataFrame:
        return merge.latest_as_of(self.stores_in.accepted, ["store_id"], as_of)

    def merged_sales(self, as_of=None) -> DataFrame:
        # Partitioned by store-week, which the join to features reuses.
        return merge.latest_as_of(self.sales_versions.repartition(*STORE_WEEK_KEY), SALES_KEY, as_of)

    def merged_features(self, as_of=None) -> DataFrame:
        return merge.latest_as_of(self.feature_versions.repartition(*STORE_WEEK_KEY), STORE_WEEK_KEY, as_of)

    # -- dimensions --------------------------------------------------------
    @cached_property
    def date_dim(self) -> DataFrame:
        # Small (one row per sales date and flag) and joined to large tables
        # after a size check, so its lineage is cut once here.
        return materialize(dims.date_dim_incremental_over_deliveries(self.sales_versions),
                           "date-dim")

    @cached_property
    def store_dim(self) -> DataFrame:
        return materialize(dims.store_dim_incremental_over_deliveries(self.sales_versions, self.stores_in.accepted),
                           "store-dim")

    # -- history and fact --------------------------------------------------
    @cached_property
    def history(self) -> DataFrame:
        # The central table: written once per job to shared storage and read
        # back, so the window plan that builds it runs once even when a job
        # reads it several times, and a lost executor re-reads files instead
        # of recomputing it.
        return materialize(hist.history_over_deliveries(self.sales_versions,
                                                        self.feature_versions), "fact-history")

    @cached_property
    def fact(self) -> DataFrame:
        return hist.current_fact(self.history)

    # -- gold and star -----------------------------------------------------
    @cached_property
    def latest_fact(self) -> DataFrame:
        return gold_ops.latest_fact(self.fact)

    @cached_property
    def large_stores(self) -> DataFrame:
        return gold_ops.large_stores(self.store_dim)

    @cached_property
    def gold(self) -> DataFrame:
        return gold_ops.gold(self.latest_fact, self.large_stores, self.date_dim)

    @cached_property
    def report_input(self) -> DataFrame:
        return gold_ops.prepare_reporting(self.gold)

    @cached_property
    def star(self) -> DataFrame:
        return gold_ops.sales_star(self.fact, self.store_dim, self.date_dim)

    @cached_property
    def prepared_star(self) -> DataFrame:
        return gold_ops.prepare_reporting(self.star)
