"""Delimited landing files and the file listing."""

import os
import tempfile
from decimal import Decimal

import pytest

from storeledger import session
from storeledger.plans.tables import CsvTables
from storeledger.session import MOST_SPLIT_BYTES, SPLIT_SETTING
from storeledger.sources.feeds import read_feed
from storeledger.sources.files import list_files, read_delimited


def test_read_delimited_tokens_quotes_and_crlf(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    path = os.path.join(folder, "stores.csv")
    # Made-up store rows for the test, with CRLF line ends.
    rows = ["Store,Type,Size", ' NULL ,null,NA', ',"",x', 'na,"a,b","q""r"', "1, A ,151315"]
    with open(path, "w", newline="") as f:
        f.write("\r\n".join(rows) + "\r\n")
    got = [tuple(r) for r in read_delimited(spark, folder, ["store_id", "store_type", "store_size"]).collect()]
    assert got == [(None, None, None), (None, None, "x"), ("na", "a,b", 'q"r'), ("1", "A", "151315")]
    listed = list_files(spark, folder).collect()
    assert len(listed) == 1 and listed[0].length == os.path.getsize(path)


def test_a_typed_load_succeeds_as_a_whole_or_changes_nothing(spark):
    folder = tempfile.mkdtemp(prefix="landing-")

    def landed(name, *lines):  # made-up files
        with open(f"{folder}/{name}", "w") as f:
            f.write("\n".join(lines) + "\n")
        return f"{folder}/{name}"

    stores = landed("stores.csv", "a,b,c", '1," A ",150', "2,NA,null")
    sales = landed("sales.csv", "Store,Dept,Date,Sales,Holiday", "1,7,2022-01-07,12.5,TRUE", '2,7,2022-01-07,"-3",NA', "3,7,2022-01-07,,false")
    tables = CsvTables(spark, f"{folder}/tables")
    tables.load(stores, sales)
    read = lambda: sorted((r.store_id, r.weekly_sales, r.isholiday, r.store_type, r.store_size)
                          for r in tables.sales_with_stores().collect())
    loaded = [(1, Decimal("12.50"), True, "A", 150), (2, Decimal("-3.00"), None, None, None), (3, None, False, None, None)]
    assert read() == loaded
    resized = landed("resized.csv", "a,b,c", "1,B,990")
    for bad in ("1,7,2022-01-07,many,true", "1,7,2022-13-07,1,true", "x,7,2022-01-07,1,true", "1,7,2022-01-07,123456789.00,true",
                "1,7,2022-01-07,1,perhaps", "1,7,2022-01-07,1", "1,7,2022-01-07,1,true,5"):
        with pytest.raises(Exception, match="no valid|wrong number"):
            tables.load(resized, landed("bad.csv", "h,h,h,h,h", "1,8,2022-01-07,1,true", bad))
    with pytest.raises(Exception, match="store_type"):
        tables.load(landed("long.csv", "a,b,c", "1,elevenchars,5"), sales)
    assert read() == loaded
    tables.load(resized, sales)
    assert read()[0] == (1, Decimal("12.50"), True, "B", 990)


def test_feeds_are_read_in_small_splits(spark, small):
    before = spark.conf.get(SPLIT_SETTING)
    try:
        for asked, used in (("128MB", str(MOST_SPLIT_BYTES)), ("1g", str(MOST_SPLIT_BYTES)), ("134217728b", str(MOST_SPLIT_BYTES)),
                            ("4m", "4m"), ("100000", "100000")):
            spark.conf.set(SPLIT_SETTING, asked)
            read_feed(spark, small, "dept_sales")
            assert spark.conf.get(SPLIT_SETTING) == used
    finally:
        spark.conf.set(SPLIT_SETTING, before)


def test_larger_feeds_are_shuffled_in_more_partitions(spark, tmp_path, monkeypatch):
    settings = [session.PARTITIONS_SETTING, session.SHUFFLED_SETTING]
    before = [spark.conf.get(s, None) for s in settings]
    try:
        spark.conf.unset(session.PARTITIONS_SETTING)
        spark.conf.set(session.SHUFFLED_SETTING, "64MB")
        rows = spark.range(3000).selectExpr(
            "id as store_id", "id as dept_id", "date'2024-01-05' as store_date", "cast(id as decimal(10,2)) as weekly_sales",
            "false as isholiday", "timestamp'2024-01-08 04:00:00' as loaded_at")
        rows.write.parquet(f"{tmp_path}/dept_sales.parquet")
        monkeypatch.setattr(session, "FEED_BYTES_A_PARTITION", 64)
        read_feed(spark, str(tmp_path), "dept_sales")
        raised = int(spark.conf.get(session.PARTITIONS_SETTING))
        assert raised > int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert spark.conf.get(session.SHUFFLED_SETTING) == str(session.MOST_SHUFFLED_BYTES)
        monkeypatch.setattr(session, "FEED_BYTES_A_PARTITION", 1 << 20)
        read_feed(spark, str(tmp_path), "dept_sales")  # never lowered
        assert int(spark.conf.get(session.PARTITIONS_SETTING)) == raised
    finally:
        for setting, value in zip(settings, before):
            spark.conf.unset(setting) if value is None else spark.conf.set(setting, value)


def test_partitions_grow_where_small_ones_are_not_joined(spark, tmp_path, monkeypatch):
    settings = ["spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions", session.SHUFFLED_SETTING]
    before = [spark.conf.get(s) for s in settings]
    try:
        spark.conf.set(settings[0], "false")
        rows = spark.range(3000)
        rows.write.parquet(f"{tmp_path}/rows.parquet")
        monkeypatch.setattr(session, "FEED_BYTES_A_PARTITION", 64)
        session.bound_shuffles(spark, f"{tmp_path}/rows.parquet")
        assert rows.repartition("id").rdd.getNumPartitions() > int(before[1])
    finally:
        for setting, value in zip(settings, before):
            spark.conf.set(setting, value)
