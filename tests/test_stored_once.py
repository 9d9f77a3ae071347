"""Costly inputs are computed once, and what a load staged doesn't stay on disk."""

import os
from decimal import Decimal

from storeledger.operators import ingest, merge
from storeledger.operators.reports import box_outliers, box_stats
from storeledger.plans.batch import DeliveryLoad
from storeledger.session import materialize


def _star(spark):
    return spark.createDataFrame([("A", 1, i, None, None, Decimal(i if i < 20 else 900)) for i in range(21)],
                                 "store_type string, store_id long, dept_id long, store_date date, isholiday string, "
                                 "store_weekly_sales decimal(10,2)")


def test_outliers_read_the_star_once(spark):
    found = box_outliers(_star(spark))
    assert "ExistingRDD" not in found._jdf.queryExecution().executedPlan().toString()
    assert [r.dept_id for r in found.collect()] == [20]


def test_approximate_statistics_read_the_star_once(spark):
    found = box_stats(_star(spark), exact=False)
    assert "ExistingRDD" not in found._jdf.queryExecution().executedPlan().toString()
    assert [r.n_outliers for r in found.collect()] == [1]


def test_only_accepted_rows_stay_staged(spark, tmp_path):
    load = DeliveryLoad(spark, str(tmp_path), None)
    for step in ("ingest", "raw"):
        load._stage(1, step, lambda: {"rows": spark.range(3)})
    load._unstage()
    assert os.listdir(tmp_path / "staging/t=1") == ["ingest"]


def test_a_delivery_is_parsed_and_judged_once(spark):
    lines = ["store,date", "1,2024-01-05,40.1,3.1,NA,NA,NA,NA,NA,211.1,8.1,FALSE", "2,2024-01-05,x,3.1,NA,NA,NA,NA,NA,211.1,8.1,FALSE"]
    rows = spark.createDataFrame([("a.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    features = ingest.ingest_features(rows.selectExpr("*", "timestamp'2024-01-08 04:00:00' as loaded_at"),
                                      lambda df: materialize(df, "parsed"))
    versions, conflicts = merge.feature_versions(features.accepted, lambda df: materialize(df, "judged"))
    for part, n in ((features.accepted, 1), (features.rejected, 1), (versions, 1), (conflicts, 0)):
        assert "ExistingRDD" not in part._jdf.queryExecution().executedPlan().toString()
        assert part.count() == n


def test_a_later_delivery_compares_only_its_own_keys(spark, tmp_path):
    """Two amounts of one date; the second delivery restates one of them and brings a new key."""
    feature = "{},2024-01-05,40.1,3.1,NA,NA,NA,NA,NA,211.1,8.1,FALSE"
    sales = {1: [(1, 1, 10), (1, 2, 20)], 2: [(1, 2, 21), (2, 1, 30)]}
    lines = {1: [feature.format(1)], 2: [feature.format(2)]}

    def read(name, t):
        if name == "dept_sales":
            return spark.createDataFrame(sales[t], "store_id long, dept_id long, n int").selectExpr(
                "store_id", "dept_id", "date'2024-01-05' as store_date", "cast(n as decimal(10,2)) as weekly_sales",
                "false as isholiday", f"timestamp_micros({t}) as loaded_at")
        return spark.createDataFrame([("a.csv", i + 2, line) for i, line in enumerate(lines[t])],
                                     "file_name string, line_no long, line string").selectExpr("*", f"timestamp_micros({t}) as loaded_at")

    load, compared = DeliveryLoad(spark, str(tmp_path), read, history_only=True), {}
    stage = load._stage

    def noted(t, step, build, by_week=()):
        out = stage(t, step, build, by_week)
        compared.update({(t, step, name): df.count() for name, df in out.items()})
        return out

    load._stage = noted
    assert load.run([1, 2]) == [1, 2]
    assert compared[2, "compared", "open"] == 1 and compared[2, "compared", "source"] == 2
    found = load.table("fact_history").selectExpr(
        "store_id", "dept_id", "int(store_weekly_sales)", "unix_micros(valid_from)", "unix_micros(valid_to)").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1, 10, 1, None), (1, 2, 20, 1, 2), (1, 2, 21, 2, None), (2, 1, 30, 2, None)]
