"""The history's events grow with the deliveries of a key, not with their square."""

import datetime as dt
from decimal import Decimal

from storeledger.operators import history
from storeledger.operators.history import delivery_events, history_over_deliveries
from storeledger.plans.layers import Layers


def test_a_key_sent_in_every_delivery(spark):
    week, start = dt.date(2023, 1, 6), dt.datetime(2023, 1, 9)
    times = [start + dt.timedelta(weeks=i) for i in range(40)]
    sales = spark.createDataFrame([(1, 2, week, Decimal(i // 10), t) for i, t in enumerate(times)],
                                  "store_id long, dept_id long, store_date date, weekly_sales decimal(10,2), loaded_at timestamp")
    names = ["temperature", "fuel_price", "markdown1", "markdown2", "markdown3", "markdown4", "markdown5"]
    features = spark.createDataFrame(
        [(1, week, *[Decimal(1)] * 7, 200, 5, t) for t in times],
        "store_id long, store_date date, " + ", ".join(f"{n} decimal(15,2)" for n in names)
        + ", cpi long, unemployment long, loaded_at timestamp")
    assert delivery_events(sales, features).count() == 80
    versions = history_over_deliveries(sales, features).orderBy("valid_from").collect()
    assert [v.store_weekly_sales for v in versions] == [0, 1, 2, 3]
    assert [v.valid_to for v in versions] == [times[10], times[20], times[30], None]


def test_both_ways_give_the_same_versions(spark, monkeypatch):
    week, start = dt.date(2023, 1, 6), dt.datetime(2023, 1, 9)
    times = [start + dt.timedelta(weeks=i) for i in range(12)]
    amounts = [1, 1, None, None, 2, 3, 3, 1]
    sales = spark.createDataFrame(
        [(store, dept, week, None if a is None else Decimal(a), times[i + dept])
         for store in (1, 2, 3) for dept in (0, 3) for i, a in enumerate(amounts)],
        "store_id long, dept_id long, store_date date, weekly_sales decimal(10,2), loaded_at timestamp")
    features = spark.createDataFrame(
        [(store, week, *[Decimal(1)] * 6, None if i % 3 else Decimal(i), 200, 5, times[i])
         for store, sent in ((1, range(2, 12)), (2, (0, 1, 5))) for i in sent],
        "store_id long, store_date date, temperature decimal(15,2), fuel_price decimal(15,2), "
        + ", ".join(f"markdown{i} decimal(15,2)" for i in range(1, 6)) + ", cpi long, unemployment long, loaded_at timestamp")
    found = []
    for most in (16, 3, 0):  # periods compared for every store, for one, for none
        monkeypatch.setattr(history, "MAX_COMPARED_PERIODS", most)
        found.append(sorted(map(str, history_over_deliveries(sales, features).collect())))
    assert found[0] == found[1] == found[2] and len(found[0]) > 12


def test_features_are_not_sorted_with_the_sales(spark, small):
    """The sales are shuffled once, and only with their own columns."""
    lay = Layers(spark, small)
    sales, features = lay.sales_versions, lay.feature_versions
    plan = history_over_deliveries(sales, features)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Union" not in plan
