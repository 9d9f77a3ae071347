"""The stored incremental load and the streams agree with the one-pass tables."""

import tempfile

import pytest

from storeledger.plans import batch, jobs
from storeledger.plans.layers import Layers
from storeledger.sources.feeds import delivery_times, read_feed


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def loaded(spark, small):
    store = tempfile.mkdtemp(prefix="batch-load-")
    times = delivery_times(*[read_feed(spark, small, n) for n in ("store_feed", "dept_sales", "feature_lines")])
    # Stop after the second delivery, then resume with a new load object.
    batch.run_batch_load(spark, small, store, until=times[1])
    load = batch.run_batch_load(spark, small, store)
    return load, times


def test_resume_applies_every_delivery_once(loaded):
    load, times = loaded
    assert load.done_times() == times
    assert load.run(times) == []  # a finished delivery is not applied again


def test_stored_tables_equal_one_pass_tables(spark, small, loaded):
    load, times = loaded
    lay = Layers(spark, small)
    assert same_rows(load.table("raw_sales"), lay.merged_sales())
    assert same_rows(load.table("raw_features"), lay.merged_features())
    assert same_rows(load.table("raw_stores"), lay.merged_stores())
    assert same_rows(load.table("date_dim"), lay.date_dim)
    assert same_rows(load.table("store_dim"), lay.store_dim)
    assert same_rows(load.table("fact_history"), lay.history)
    assert same_rows(load.table("fact"), lay.fact)
    assert same_rows(load.table("gold"), lay.gold)


def test_streamed_history_equals_batch(spark, small):
    got = jobs.stream_sales_history(spark, small)
    assert same_rows(got, Layers(spark, small).history)


def test_full_reload_gold_has_latest_store_attributes(spark, small):
    gold = jobs.full_reload(spark, small)
    assert gold.columns == jobs.gold(spark, small).columns
    assert gold.count() > 0


def test_stop_in_the_middle_of_a_delivery_then_resume(spark, small):
    """A stop after the raw tables were replaced but before the history was
    written replays the staged history instead of recomputing it."""
    store = tempfile.mkdtemp(prefix="batch-stop-")
    read = batch.feed_reader(spark, small)
    times = delivery_times(*[read_feed(spark, small, n) for n in ("store_feed", "dept_sales", "feature_lines")])
    load = batch.DeliveryLoad(spark, store, read)
    load.run(times[:1])

    class Stop(Exception):
        pass

    original = batch.DeliveryLoad._replace_weeks

    def stop_at_history(self, df, table):
        if table == "history_open":
            raise Stop()
        return original(self, df, table)

    batch.DeliveryLoad._replace_weeks = stop_at_history
    try:
        with pytest.raises(Stop):
            load.apply(times[1])
    finally:
        batch.DeliveryLoad._replace_weeks = original
    assert load.done_times() == times[:1]
    resumed = batch.DeliveryLoad(spark, store, read)
    resumed.run(times)
    lay = Layers(spark, small)
    assert same_rows(resumed.table("fact_history"), lay.history)
    assert same_rows(resumed.table("raw_sales"), lay.merged_sales())
    assert same_rows(resumed.table("gold"), lay.gold)


@pytest.fixture(scope="module")
def split_feeds(spark, small):
    """The sample feeds rewritten with one file per delivery, newest first, so
    the streams see several batches and restatements before the originals."""
    out = tempfile.mkdtemp(prefix="split-feeds-")
    from pyspark.sql import functions as F
    for name in ("dept_sales", "feature_lines"):
        df = read_feed(spark, small, name)
        for t in sorted(delivery_times(df), reverse=True):
            (df.where(F.col("loaded_at") == F.timestamp_micros(F.lit(t))).coalesce(1)
             .write.mode("append").parquet(f"{out}/{name}.parquet"))
    return out


@pytest.fixture(scope="module")
def recent(spark, small):
    """The last weeks of the sample's sales and features, in its last two deliveries."""
    from pyspark.sql import functions as F
    times = delivery_times(read_feed(spark, small, "dept_sales"))[-2:]
    late = F.unix_micros("loaded_at").isin(times)
    return times, {"dept_sales": read_feed(spark, small, "dept_sales").where(late & (F.col("store_date") >= "2023-12-01")),
                   "feature_lines": read_feed(spark, small, "feature_lines").where(late)}


def test_first_delivery_without_features(spark, recent):
    """Its sales have no fact row yet; the next delivery brings the features."""
    from pyspark.sql import functions as F
    times, feeds = recent

    def late_features(name, t):
        if name == "feature_lines":
            return feeds[name].withColumn("loaded_at", F.timestamp_micros(F.lit(t))).where(F.lit(t == times[1]))
        return feeds[name].where(F.unix_micros("loaded_at") == t)

    load = batch.DeliveryLoad(spark, tempfile.mkdtemp(prefix="late-features-"), late_features, history_only=True)
    assert load.run(times) == times
    first, second = (r.row_count for r in load.counts().where("table_name = 'fact'").orderBy("loaded_at").collect())
    assert first == 0 and second > 0
