"""Job entry points: one function per published table or check.

Each takes a SparkSession and the folder holding the landed feeds
(``store_feed``, ``dept_sales``, ``feature_lines`` as Parquet) and returns a
DataFrame.  Jobs that store tables write under the session's storage root
(see :func:`storeledger.session.storage_root`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators import dimensions as dims
from storeledger.operators import history as hist
from storeledger.operators import ingest, lifts, merge, modeling, monitoring, quality, reports
from storeledger.plans import batch, runs
from storeledger.plans.layers import Layers
from storeledger.plans.tables import StoredTable, dimension_load, store_ingested, store_version
from storeledger.schemas import HISTORY_COLUMNS
from storeledger.session import new_run_dir
from storeledger.sources.feeds import micros
from storeledger.streaming import feeds as streaming
from storeledger.sources.files import landing_files as _landing_files

# Instant at which ``fact_as_of`` reads the history (UTC).
FACT_AS_OF_INSTANT = "2023-12-20 00:00:00"
# The delivery that ``withdraw_delivery`` takes back (UTC).
WITHDRAWN_DELIVERY = "2023-12-25 04:10:00"


# -- ingest -----------------------------------------------------------------

def ingest_stores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Typed raw store rows of every delivery, stored beside the rejected ones."""
    return store_ingested(Layers(spark, feeds_dir).stores_in, new_run_dir(spark, "ingest-stores"))


def ingest_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Typed raw sales rows of every delivery, exact repeats counted once."""
    return store_ingested(Layers(spark, feeds_dir).sales_in, new_run_dir(spark, "ingest-sales"))


def ingest_features(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Typed store-week feature rows parsed from the delivered CSV lines."""
    return store_ingested(Layers(spark, feeds_dir).features_in, new_run_dir(spark, "ingest-features"))


def landing_files(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Delivered feature files with delivery time, line count, bytes, header."""
    return _landing_files(Layers(spark, feeds_dir).feature_lines)


def quarantine_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rejected input rows per feed, delivery and reason."""
    lay = Layers(spark, feeds_dir)
    return ingest.quarantine_summary(lay.stores_in.rejected, lay.sales_in.rejected,
                                     lay.features_in.rejected)


# -- merged raw tables --------------------------------------------------------

def raw_stores_merge(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The raw store table after every delivery: each store's latest row."""
    read = batch.feed_reader(spark, feeds_dir)
    table = StoredTable(spark, new_run_dir(spark, "raw-stores"))
    return table.merge(Layers(spark, feeds_dir).deliveries("store_feed"), lambda stored, t: merge.upsert(
        stored, ingest.ingest_stores(read("store_feed", t)).accepted, ["store_id"]))


def raw_sales_merge(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The raw sales table after every delivery: each key's latest row."""
    return Layers(spark, feeds_dir).merged_sales()


def raw_features_merge(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The raw store-week feature table after every delivery."""
    return Layers(spark, feeds_dir).merged_features()


def store_attribute_changes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store type or size changes between store deliveries."""
    return dims.store_changes(Layers(spark, feeds_dir).stores_in.accepted)


def check_sales_without_features(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Merged sales rows without a merged feature row for their store-week."""
    lay = Layers(spark, feeds_dir)
    return hist.sales_without_features(lay.merged_sales(), lay.merged_features())


def fact_source(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fact rows as of the latest delivery: merged sales with their features."""
    lay = Layers(spark, feeds_dir)
    t = lay.deliveries("dept_sales", "feature_lines")[-1]
    return hist.fact_source(lay.merged_sales(), lay.merged_features(), t)


# -- dimensions ---------------------------------------------------------------

def date_dim_build(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The date dimension as created by the first delivery."""
    lay = Layers(spark, feeds_dir)
    t = lay.deliveries("dept_sales")[0]
    return store_version(spark, "date-dim", dims.date_dim_rows(lay.merged_sales(t), t), t)


def date_dim_incremental(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The date dimension after inserting the new dates of each delivery into the stored table."""
    return dimension_load(spark, feeds_dir, overwrite=False).merge_dates(
        Layers(spark, feeds_dir).deliveries("dept_sales"))


def date_dim_upsert(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The date dimension after a type-1 merge of each delivery into the stored table."""
    return dimension_load(spark, feeds_dir, overwrite=True).merge_dates(
        Layers(spark, feeds_dir).deliveries("dept_sales"))


def store_dim_build(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The store dimension as created by the first delivery."""
    lay = Layers(spark, feeds_dir)
    t = lay.deliveries("store_feed", "dept_sales")[0]
    return store_version(spark, "store-dim", dims.store_dim_rows(lay.merged_sales(t), lay.merged_stores(t), t), t)


def store_dim_incremental(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The store dimension after inserting the new pairs of each delivery into the stored table."""
    return dimension_load(spark, feeds_dir, overwrite=False).merge_stores(
        Layers(spark, feeds_dir).deliveries("store_feed", "dept_sales"))


def store_dim_upsert(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The store dimension after a type-1 merge of each delivery into the stored table."""
    return dimension_load(spark, feeds_dir, overwrite=True).merge_stores(
        Layers(spark, feeds_dir).deliveries("store_feed", "dept_sales"))


def large_stores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store-department rows of stores of at least 150,000 square feet."""
    return Layers(spark, feeds_dir).large_stores


# -- history and fact ---------------------------------------------------------

def fact_history_initial(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The version history as created by the first delivery."""
    lay = Layers(spark, feeds_dir)
    t = lay.deliveries("dept_sales", "feature_lines")[0]
    source = hist.fact_source(lay.merged_sales(t), lay.merged_features(t), t)
    return store_version(spark, "fact-history", hist.scd2_init(source, t), t)


def fact_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every fact version after all deliveries."""
    return Layers(spark, feeds_dir).history


def fact_history_changes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Status of each fact key at every delivery after the first."""
    lay = Layers(spark, feeds_dir)
    return hist.history_changes(lay.history, lay.deliveries("dept_sales", "feature_lines"))


def fact_current(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The current fact: the open version of every key."""
    lay = Layers(spark, feeds_dir)
    return store_version(spark, "fact", lay.fact, lay.deliveries("dept_sales", "feature_lines")[-1])


def fact_as_of(spark: SparkSession, feeds_dir: str, instant: str = FACT_AS_OF_INSTANT) -> DataFrame:
    """The fact as it stood at ``instant``."""
    return hist.fact_as_of(Layers(spark, feeds_dir).history, instant)


def history_restated_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Recorded changes of weekly sales, with old and new amounts."""
    return hist.restated_sales(Layers(spark, feeds_dir).history)


def check_history_integrity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Keys whose versions break the history's laws (empty = pass)."""
    return hist.history_problems(Layers(spark, feeds_dir).history)


def latest_fact(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The latest week of every store and department."""
    return Layers(spark, feeds_dir).latest_fact


def gold(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The reduced gold table."""
    lay = Layers(spark, feeds_dir)
    return store_version(spark, "gold", lay.gold, lay.deliveries()[-1])


def sales_star(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The whole current fact joined to both dimensions."""
    return Layers(spark, feeds_dir).star


def report_input(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Gold prepared for reporting."""
    return Layers(spark, feeds_dir).report_input


# -- data quality -------------------------------------------------------------

def check_not_null(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Failures of the seven declared not-null checks."""
    lay = Layers(spark, feeds_dir)
    return quality.null_counts({"date_dim": lay.date_dim, "store_dim": lay.store_dim,
                                "fact": lay.fact})


def check_unique_date_id(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Date keys stored more than once."""
    return quality.duplicate_keys(Layers(spark, feeds_dir).date_dim, ["date_id"], skip_null=True)


def check_unique_fact_key(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fact keys occurring more than once in the current fact."""
    return quality.duplicate_keys(Layers(spark, feeds_dir).fact, ["store_id", "dept_id", "store_date"])


def check_orphans(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current fact rows without their dimension rows."""
    lay = Layers(spark, feeds_dir)
    return quality.fact_orphans(lay.fact, lay.store_dim, lay.date_dim)


def check_store_type_values(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store-dimension rows with a store type other than A, B or C."""
    return quality.accepted_values(Layers(spark, feeds_dir).store_dim, "store_type").select(
        "store_id", "dept_id", "store_type")


def check_suite(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every declared check as one table of failure counts."""
    lay = Layers(spark, feeds_dir)
    results = quality.check_suite(spark, lay.date_dim, lay.store_dim, lay.fact).withColumn("run_at", F.current_timestamp())
    return monitoring.store_check_results(results, new_run_dir(spark, "check-suite")).drop("run_at")


# -- following the load ---------------------------------------------------------

def check_results_by_delivery(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every check after each delivery, kept in a stored table."""
    lay = Layers(spark, feeds_dir)
    results = monitoring.check_results(lay.date_dim, lay.store_dim, lay.history, lay.deliveries())
    return monitoring.store_check_results(results, new_run_dir(spark, "check-results"))


def store_week_feature_gaps(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store-weeks with sales but no features after each delivery."""
    lay = Layers(spark, feeds_dir)
    return monitoring.feature_gaps(lay.sales_versions, lay.feature_versions, lay.deliveries("dept_sales", "feature_lines"))


def sales_reconciliation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales per week from the raw table to the star, with what was lost and repeated on the way."""
    lay = Layers(spark, feeds_dir)
    return monitoring.reconcile_sales(lay.merged_sales(), lay.fact, lay.store_dim, lay.star)


def comparable_sales_growth(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Growth of weekly sales over a year, of the stores that reported in both weeks."""
    return monitoring.comparable_growth(Layers(spark, feeds_dir).fact)


def sales_revisions_by_delivery(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How late rows and restatements revised the total sales of each date."""
    lay = Layers(spark, feeds_dir)
    return monitoring.sales_revisions(lay.history, lay.deliveries("dept_sales", "feature_lines"))


def sales_reporting_gaps(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Runs of weeks in which a store's department reported no sales."""
    return monitoring.reporting_gaps(Layers(spark, feeds_dir).merged_sales())


# -- reports on gold ----------------------------------------------------------

def report_sales_by_store_holiday(spark, feeds_dir):
    """Holiday and non-holiday sales per store, from gold."""
    return reports.sales_by_store_holiday(Layers(spark, feeds_dir).report_input)


def report_sales_by_temperature_year(spark, feeds_dir):
    """Sales-against-temperature points per year, from gold."""
    return reports.sales_by_temperature_year(Layers(spark, feeds_dir).report_input)


def report_sales_by_store_size(spark, feeds_dir):
    """Mean weekly sales per store size, from gold."""
    return reports.sales_by_store_size(Layers(spark, feeds_dir).report_input)


def report_sales_by_type_month(spark, feeds_dir):
    """Total sales per store type and month, from gold."""
    return reports.sales_by_type_month(Layers(spark, feeds_dir).report_input)


def report_markdown_by_year_store(spark, feeds_dir):
    """Total markdown per year and store, from gold."""
    return reports.markdown_by_year_store(Layers(spark, feeds_dir).report_input)


def report_sales_distribution_by_type(spark, feeds_dir):
    """Box-plot statistics of weekly sales per store type, from gold."""
    return reports.box_stats(Layers(spark, feeds_dir).report_input)


def report_sales_outliers_by_type(spark, feeds_dir):
    """Gold rows that are box-plot outliers within their store type."""
    return reports.box_outliers(Layers(spark, feeds_dir).report_input)


def report_fuel_price_by_year(spark, feeds_dir):
    """Mean fuel price per year, from gold."""
    return reports.fuel_price_by_year(Layers(spark, feeds_dir).report_input)


def report_sales_over_time(spark, feeds_dir):
    """Total sales per week-ending date, from gold."""
    return reports.sales_over_time(Layers(spark, feeds_dir).report_input)


def report_sales_by_cpi(spark, feeds_dir):
    """Mean weekly sales per CPI, from gold."""
    return reports.sales_by_cpi(Layers(spark, feeds_dir).report_input)


def report_top_departments(spark, feeds_dir):
    """The twenty departments with the highest sales in gold."""
    return reports.top_departments(Layers(spark, feeds_dir).report_input, k=20)


# -- dashboards on the whole star ---------------------------------------------

def dashboard_sales_by_store_holiday(spark, feeds_dir):
    return reports.sales_by_store_holiday(Layers(spark, feeds_dir).prepared_star)


def dashboard_sales_totals_by_temperature_year(spark, feeds_dir):
    return reports.sales_totals_by_temperature_year(Layers(spark, feeds_dir).prepared_star)


def dashboard_sales_by_store_size(spark, feeds_dir):
    return reports.sales_by_store_size(Layers(spark, feeds_dir).prepared_star)


def dashboard_sales_by_type_month(spark, feeds_dir):
    return reports.sales_by_type_month(Layers(spark, feeds_dir).prepared_star)


def dashboard_markdown_by_year_store(spark, feeds_dir):
    return reports.markdown_by_year_store(Layers(spark, feeds_dir).prepared_star)


def dashboard_markdown_by_year_store_per_week(spark, feeds_dir):
    return reports.markdown_by_year_store(Layers(spark, feeds_dir).prepared_star, per_store_week=True)


def dashboard_fuel_price_by_year(spark, feeds_dir):
    return reports.fuel_price_by_year(Layers(spark, feeds_dir).prepared_star)


def dashboard_fuel_price_by_year_per_week(spark, feeds_dir):
    return reports.fuel_price_by_year(Layers(spark, feeds_dir).prepared_star, per_store_week=True)


def dashboard_sales_distribution_by_type(spark, feeds_dir):
    return reports.box_stats(Layers(spark, feeds_dir).prepared_star)


def dashboard_sales_outliers_by_type(spark, feeds_dir):
    return reports.box_outliers(Layers(spark, feeds_dir).prepared_star)


def dashboard_sales_distribution_approx(spark, feeds_dir):
    return reports.box_stats(Layers(spark, feeds_dir).prepared_star, exact=False)


def dashboard_sales_calendar_rollup(spark, feeds_dir):
    return reports.calendar_rollup(Layers(spark, feeds_dir).prepared_star)


def dashboard_sales_by_cpi(spark, feeds_dir):
    return reports.sales_by_cpi(Layers(spark, feeds_dir).prepared_star)


def dashboard_sales_by_cpi_store(spark, feeds_dir):
    return reports.sales_by_cpi(Layers(spark, feeds_dir).prepared_star, by=("store_id",))


def dashboard_sales_by_cpi_date(spark, feeds_dir):
    return reports.sales_by_cpi(Layers(spark, feeds_dir).prepared_star, by=("store_date",))


def dashboard_department_totals(spark, feeds_dir):
    return reports.top_departments(Layers(spark, feeds_dir).prepared_star, k=None,
                                   keep_null_dept=True)


# -- models -------------------------------------------------------------------

def sales_feature_regression(spark, feeds_dir):
    """Least-squares fit of weekly sales on the store-week features."""
    return modeling.sales_feature_regression(Layers(spark, feeds_dir).prepared_star)


def weekly_sales_forecast(spark, feeds_dir):
    """Sales forecast per store and department for the weeks after the last sales week."""
    lay = Layers(spark, feeds_dir)
    return modeling.weekly_sales_forecast(lay.merged_sales(), lay.merged_features())


def holiday_lift_by_department(spark, feeds_dir):
    """Sales of each department in holiday weeks against the ordinary weeks around them."""
    return lifts.holiday_lift(Layers(spark, feeds_dir).merged_sales())


def markdown_lift_by_department(spark, feeds_dir):
    """The rise of each department's weekly sales per dollar of markdown."""
    return lifts.markdown_lift(Layers(spark, feeds_dir).fact)


# -- stored runs ----------------------------------------------------------------

def batch_load(spark, feeds_dir):
    """Apply every delivery in turn to stored layer tables (restartable);
    row counts of each table after each delivery."""
    load = batch.run_batch_load(spark, feeds_dir, new_run_dir(spark, "batch-load"))
    return load.counts()


def withdraw_delivery(spark, feeds_dir, delivered_at: str = WITHDRAWN_DELIVERY):
    """The fact history of a stored load after one of its deliveries was withdrawn again."""
    load = batch.run_batch_load(spark, feeds_dir, new_run_dir(spark, "withdrawal"))
    load.withdraw(micros(delivered_at))
    return load.table("fact_history").select(HISTORY_COLUMNS)


def layer_row_counts(spark, feeds_dir):
    """Row count of every layer table after all deliveries."""
    return runs.layer_row_counts(Layers(spark, feeds_dir))


def full_reload(spark, feeds_dir):
    """Rebuild every layer in one run at the last delivery; returns gold."""
    return runs.full_reload(spark, feeds_dir, new_run_dir(spark, "full-reload"))


def reload_differences(spark, feeds_dir):
    """The rows in which the tables loaded delivery by delivery differ from a full rebuild."""
    lay, rebuilt = Layers(spark, feeds_dir), new_run_dir(spark, "full-reload")
    runs.full_reload(spark, feeds_dir, rebuilt, lay)
    return runs.reload_differences({"date_dim": lay.date_dim, "store_dim": lay.store_dim, "fact": lay.fact,
                                    "gold": lay.gold}, rebuilt)


def reports_run(spark, feeds_dir):
    """Write the ten gold report tables in one job; their row counts."""
    return runs.reports_run(spark, feeds_dir, new_run_dir(spark, "reports"))


# -- streams ----------------------------------------------------------------------

def stream_ingest_features(spark, feeds_dir):
    """Typed feature rows written continuously by a stream over feature lines."""
    out = new_run_dir(spark, "stream-features")
    streaming.stream_features(spark, feeds_dir, out)
    return streaming.streamed_features(spark, out)


def stream_weekly_sales_totals(spark, feeds_dir):
    """Total sales per week-ending date kept current by a stream over sales."""
    out = new_run_dir(spark, "stream-totals")
    streaming.stream_sales_totals(spark, feeds_dir, out)
    return streaming.streamed_sales_totals(spark, out)


def stream_sales_history(spark, feeds_dir):
    """The fact history kept current by streams over sales and features."""
    out = new_run_dir(spark, "stream-history")
    load = streaming.stream_history(spark, feeds_dir, out)
    return load.table("fact_history").select(HISTORY_COLUMNS)
