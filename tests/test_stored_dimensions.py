"""Dimensions merged into stored tables, on made-up deliveries."""

import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest

from storeledger.operators import ingest
from storeledger.plans.tables import DimensionLoad, StoredTable, store_ingested
from storeledger.sources.feeds import FEEDS

DAY = 86_400_000_000
WEEK_1, WEEK_2 = date(2022, 1, 7), date(2022, 1, 14)

# Store 1 grows with the second delivery and store 2 is listed only then; the
# holiday flag of the first week changes for the only row that has it.
STORES = {1: [(1, "A", 100)], 2: [(1, "A", 160), (2, "B", 90)]}
SALES = {1: [(1, 7, WEEK_1, "5.00", False), (2, 7, WEEK_1, "4.00", False)],
         2: [(1, 7, WEEK_1, "5.00", True), (2, 7, WEEK_1, "4.00", True), (1, 8, WEEK_2, "6.00", None)]}


@pytest.fixture(scope="module")
def read(spark):
    def feed(name, t):
        day = t // DAY
        rows = STORES[day] if name == "store_feed" else [(*r[:3], Decimal(r[3]), r[4]) for r in SALES[day]]
        columns = (["store_id", "store_type", "store_size"] if name == "store_feed"
                   else ["store_id", "dept_id", "store_date", "weekly_sales", "isholiday"])
        at = datetime(1970, 1, 1 + day)
        schema = FEEDS[name]
        return spark.createDataFrame([tuple((dict(zip(columns, r)) | {"loaded_at": at})[f.name] for f in schema)
                                      for r in rows], schema)
    return feed


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns, "insert_date", "update_date").collect()), key=str)


def at(day):
    return datetime(1970, 1, 1 + day)


def test_changed_attributes_overwrite_stored_rows_once(spark, read):
    load = DimensionLoad(spark, tempfile.mkdtemp(prefix="dimensions-"), read, overwrite=True)
    load.merge_dates([DAY])
    load.merge_stores([DAY])
    for _ in range(2):  # the second run has nothing left to do
        dates, stores = load.merge_dates([DAY, 2 * DAY]), load.merge_stores([DAY, 2 * DAY])
        assert rows(dates, "date_id", "isholiday") == [
            (20220107, "true", at(1), at(2)), (20220114, None, at(2), at(2))]
        assert rows(stores, "store_id", "dept_id", "store_type", "store_size") == [
            (1, 7, "A", 160, at(1), at(2)), (1, 8, "A", 160, at(2), at(2)), (2, 7, "B", 90, at(2), at(2))]


def test_inserting_only_keeps_stored_rows(spark, read):
    load = DimensionLoad(spark, tempfile.mkdtemp(prefix="dimensions-"), read, overwrite=False)
    assert rows(load.merge_dates([DAY, 2 * DAY]), "date_id", "isholiday") == [
        (20220107, "false", at(1), at(1)), (20220114, None, at(2), at(2))]
    assert rows(load.merge_stores([DAY, 2 * DAY]), "store_id", "dept_id", "store_size") == [
        (1, 7, 100, at(1), at(1)), (1, 8, 160, at(2), at(2)), (2, 7, 90, at(2), at(2))]


def test_a_stopped_write_leaves_the_version_before_it(spark):
    path = tempfile.mkdtemp(prefix="table-")
    table = StoredTable(spark, path)
    assert table.version() is None
    table.replace(spark.range(3), 1)
    # Files of a second version without the marker of a finished write.
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/v=2")
    assert (table.version(), table.read().count()) == (1, 3)
    assert table.merge([1, 2], lambda stored, t: stored.limit(2)).count() == 2
    assert table.version() == 2


def test_ingested_deliveries_are_stored_beside_what_was_rejected(spark, read):
    path = tempfile.mkdtemp(prefix="ingest-")
    for t in (DAY, 2 * DAY, 2 * DAY):  # the last one again
        store_ingested(ingest.ingest_stores(read("store_feed", t)), path)
    assert spark.read.parquet(f"{path}/accepted").groupBy("t").count().orderBy("t").collect() == [(DAY, 1), (2 * DAY, 2)]
    nothing = store_ingested(ingest.ingest_stores(read("store_feed", DAY).limit(0)), tempfile.mkdtemp(prefix="ingest-"))
    assert nothing.count() == 0
