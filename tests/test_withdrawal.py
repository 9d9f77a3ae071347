"""A withdrawn delivery leaves the stored tables as if it had never arrived."""

import tempfile

import pytest
from pyspark.sql import functions as F

from storeledger.plans import batch, jobs
from storeledger.plans.layers import Layers
from storeledger.sources.feeds import FEEDS, delivery_times, read_feed


def differing_rows(a, b):
    return a.exceptAll(b).count() + b.exceptAll(a).count()


def feeds_without(spark, feeds_dir, times):
    out = tempfile.mkdtemp(prefix="feeds-")
    for name in FEEDS:
        read_feed(spark, feeds_dir, name).where(~F.unix_micros("loaded_at").isin(times)).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.fixture(scope="module")
def small(spark, data_root):
    """The four deliveries around the one that is withdrawn by default."""
    feeds = f"{data_root}/sf0.001"
    times = delivery_times(*[read_feed(spark, feeds, n) for n in FEEDS])
    at = times.index(jobs.micros(jobs.WITHDRAWN_DELIVERY))
    return feeds_without(spark, feeds, [t for t in times if t not in times[at - 1:at + 3]])


@pytest.fixture(scope="module")
def load(spark, small):
    return batch.run_batch_load(spark, small, tempfile.mkdtemp(prefix="withdrawal-"))


def test_tables_equal_a_load_without_the_delivery(spark, small, load):
    times = load.done_times()
    gone = []
    # One in the middle, then the first, which created the tables, then the last.
    for t in (jobs.micros(jobs.WITHDRAWN_DELIVERY), times[0], times[-1]):
        assert load.withdraw(t)
        gone.append(t)
        expected = Layers(spark, feeds_without(spark, small, gone))
        got = {
            "raw_stores": (load.table("raw_stores"), expected.merged_stores()),
            "raw_sales": (load.table("raw_sales"), expected.merged_sales()),
            "raw_features": (load.table("raw_features"), expected.merged_features()),
            "date_dim": (load.table("date_dim"), expected.date_dim),
            "store_dim": (load.table("store_dim"), expected.store_dim),
            "fact_history": (load.table("fact_history"), expected.history),
            "fact": (load.table("fact"), expected.fact),
            "gold": (load.table("gold"), expected.gold),
        }
        assert {name: differing_rows(*pair) for name, pair in got.items()} == dict.fromkeys(got, 0), t
    # Nothing is withdrawn twice, and nothing that never came; loading again brings nothing back.
    before = load.table("fact_history").count()
    assert not load.withdraw(gone[0]) and not load.withdraw(12345)
    again = batch.run_batch_load(spark, small, load.store_dir)
    assert again.table("fact_history").count() == before
    assert delivery_times(read_feed(spark, small, "dept_sales"))[-1] in again.done_times()
