"""Dimension, history, report and model operators on small hand-made inputs."""

import datetime as dt
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from storeledger.operators import dimensions as dims
from storeledger.operators import history as hist
from storeledger.operators import modeling, reports
from storeledger.plans import jobs
from storeledger.plans.layers import Layers

T1, T2, T3 = (dt.datetime(2024, 1, d, 0, 0) for d in (1, 8, 15))
D = dt.date(2021, 1, 8)


def test_insert_new_null_safe_and_not_in(spark):
    target = spark.createDataFrame([(1, 1)], "store_id bigint, dept_id bigint")
    source = spark.createDataFrame([(1, 1), (1, None), (2, None), (3, 3), (None, None)],
                                   "store_id bigint, dept_id bigint")
    keys = ["store_id", "dept_id"]
    default = dims.insert_new(target, source, keys).collect()
    assert sorted(map(tuple, default), key=str) == sorted(
        [(1, 1), (1, None), (2, None), (3, 3), (None, None)], key=str)
    # SQL NOT IN: a source key with a NULL never qualifies.
    strict = dims.insert_new(target, source, keys, null_aware=True).collect()
    assert sorted(map(tuple, strict), key=str) == sorted([(1, 1), (3, 3)], key=str)
    blocked = dims.insert_new(target.union(spark.createDataFrame([(5, None)], target.schema)),
                              source, keys, null_aware=True)
    assert blocked.count() == 2


def test_scd1_upsert_keeps_insert_date_and_updates_to_null(spark):
    schema = "store_id bigint, dept_id bigint, store_type string, store_size bigint, insert_date timestamp, update_date timestamp"
    target = spark.createDataFrame([(1, 1, "A", 100, T1, T1), (2, 1, "B", 50, T1, T1)], schema)
    source = spark.createDataFrame([(1, 1, "A", 200, T2, T2), (1, 2, "A", 200, T2, T2),
                                    (2, 1, "B", None, T2, T2)], schema)
    out = {(r.store_id, r.dept_id): r for r in
           dims.scd1_upsert(target, source, ["store_id", "dept_id"], ["store_type", "store_size"], T2).collect()}
    assert (out[(1, 1)].store_size, out[(1, 1)].insert_date, out[(1, 1)].update_date) == (200, T1, T2)
    assert (out[(1, 2)].insert_date, out[(1, 2)].update_date) == (T2, T2)
    assert out[(2, 1)].store_size is None and out[(2, 1)].update_date == T2
    assert dims.scd1_upsert(target, target, ["store_id", "dept_id"], ["store_type", "store_size"], T3) \
        .exceptAll(target).count() == 0


def _source(spark, rows, t):
    cols = ("store_date date, store_id bigint, dept_id bigint, store_weekly_sales decimal(10,2), "
            "fuel_price decimal(10,3), store_temperature decimal(10,2), unemployment bigint, cpi bigint, "
            "markdown1 decimal(15,2), markdown2 decimal(10,2), markdown3 decimal(15,2), "
            "markdown4 decimal(15,2), markdown5 decimal(15,2), insert_date timestamp, update_date timestamp")
    return spark.createDataFrame([(D, 1, d, Decimal(s), None, None, None, None, md, None, None, None, None, t, t)
                                  for d, s, md in rows], cols)


def test_scd2_versions_abut_and_reapply_is_a_no_op(spark):
    h = hist.scd2_init(_source(spark, [(1, "100"), (2, "5")] and [(1, "100", None), (2, "5", None)], T1), T1)
    h = hist.scd2_apply(h, _source(spark, [(1, "110", None), (2, "5", Decimal("0"))], T2), T2)
    h = hist.scd2_apply(h, _source(spark, [(1, "100", None), (2, "5", Decimal("0")), (3, "1", None)], T3), T3)
    again = hist.scd2_apply(h, _source(spark, [(1, "100", None), (2, "5", Decimal("0")), (3, "1", None)], T3), T3)
    assert again.exceptAll(h).count() == 0 and h.exceptAll(again).count() == 0
    v1 = sorted((r.valid_from, r.valid_to, r.store_weekly_sales) for r in h.where("dept_id = 1").collect())
    assert v1 == [(T1, T2, Decimal("100.00")), (T2, T3, Decimal("110.00")), (T3, None, Decimal("100.00"))]
    v2 = sorted((r.valid_from, r.valid_to) for r in h.where("dept_id = 2").collect())
    assert v2 == [(T1, T2), (T2, None)]  # markdown NULL -> 0 is a change
    assert hist.history_problems(h).count() == 0
    restated = hist.restated_sales(h).collect()
    assert sorted((r.changed_at, r.old_sales, r.new_sales) for r in restated) == [
        (T2, Decimal("100.00"), Decimal("110.00")), (T3, Decimal("110.00"), Decimal("100.00"))]


def test_box_stats_match_numpy(spark):
    vals = [1, 2, 4, 8, 16, 100]
    df = spark.createDataFrame([("A", Decimal(v)) for v in vals] + [("B", Decimal(3)), ("B", None)],
                               "store_type string, store_weekly_sales decimal(10,2)")
    out = {r.store_type: r for r in reports.box_stats(df).collect()}
    q1, med, q3 = np.percentile(vals, [25, 50, 75])
    a = out["A"]
    assert (a.n, a.q1, a.median, a.q3) == (6, q1, med, q3) == (6, 2.5, 6.0, 14.0)
    assert (a.whisker_low, a.whisker_high, a.n_outliers) == (1.0, 16.0, 1)
    assert (out["B"].n, out["B"].q1, out["B"].whisker_low) == (1, 3.0, 3.0)
    outliers = reports.box_outliers(df.withColumn("store_id", F.lit(1)).withColumn("dept_id", F.lit(1))
                                    .withColumn("store_date", F.lit(D)).withColumn("isholiday", F.lit(None)))
    assert [r.store_weekly_sales for r in outliers.collect()] == [Decimal("100.00")]
    approx = {r.store_type: r for r in reports.box_stats(df, exact=False).collect()}
    assert approx["A"].n == 6 and approx["A"].n_outliers == 1


def test_order_statistics_many_buckets_match_numpy(spark):
    rng = np.random.default_rng(7)
    vals = np.round(rng.normal(100, 30, 5000), 2)
    df = spark.createDataFrame([("A", float(v)) for v in vals], "store_type string, v double")
    q = reports.order_statistics(reports.value_counts(df, ["store_type"]), ["store_type"], buckets=64).first()
    assert np.allclose([q.q0, q.q1, q.q2], np.percentile(vals, [25, 50, 75]), rtol=0, atol=1e-9)


def test_top_departments_ties_go_to_smaller_dept(spark):
    rows = [(d, Decimal(100 - d)) for d in range(1, 20)] + [(20, Decimal(1)), (21, Decimal(1))]
    df = spark.createDataFrame(rows, "dept_id bigint, store_weekly_sales decimal(10,2)")
    got = {r.dept_id for r in reports.top_departments(df, k=20).collect()}
    assert got == set(range(1, 21))


def test_markdown_per_store_week(spark):
    df = spark.createDataFrame([(2021, 1, D, Decimal(10), None, None, None, None)] * 3,
                               "year int, store_id bigint, store_date date, markdown1 decimal(15,2), "
                               "markdown2 decimal(10,2), markdown3 decimal(15,2), markdown4 decimal(15,2), "
                               "markdown5 decimal(15,2)")
    assert reports.markdown_by_year_store(df).first().total_markdown == 30.0
    assert reports.markdown_by_year_store(df, per_store_week=True).first().total_markdown == 10.0


def test_regression_matches_least_squares(spark, small):
    star = Layers(spark, small).prepared_star
    got = {r.term: r for r in modeling.sales_feature_regression(star).collect()}
    cols = ["store_weekly_sales", "store_temperature", "fuel_price", "cpi", "unemployment",
            "markdown1", "markdown2", "markdown3", "markdown4", "markdown5"]
    rows = star.select(cols).dropna(subset=cols[:5]).collect()
    y = np.array([float(r[0]) for r in rows])
    x = np.array([[1.0, float(r[1]), float(r[2]), float(r[3]), float(r[4]),
                   sum(float(v or 0) for v in r[5:])] for r in rows])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    terms = ["intercept", "store_temperature", "fuel_price", "cpi", "unemployment", "total_markdown"]
    assert all(got[t].n_rows == len(rows) for t in terms)
    assert np.allclose([got[t].coefficient for t in terms], coef, rtol=1e-6, atol=1e-6)


def test_forecast_beats_last_value_on_held_out_weeks(spark, medium):
    lay = Layers(spark, medium)
    sales = lay.merged_sales().where(F.col("weekly_sales").isNotNull() & (F.dayofweek("store_date") == 6))
    last = sales.agg(F.max("store_date")).first()[0]
    cut = last - dt.timedelta(days=28)
    fc = modeling.weekly_sales_forecast(lay.merged_sales(), lay.merged_features(), as_of=cut)
    actual = sales.where(F.col("store_date") > F.lit(cut)).select(
        "store_id", "dept_id", "store_date", F.col("weekly_sales").cast("double").alias("y"))
    naive = (sales.where(F.col("store_date") == F.lit(cut))
             .select("store_id", "dept_id", F.col("weekly_sales").cast("double").alias("naive")))
    j = fc.join(actual, ["store_id", "dept_id", "store_date"]).join(naive, ["store_id", "dept_id"])
    m = j.agg(F.avg(F.abs(F.col("forecast_sales") - F.col("y"))).alias("f"),
              F.avg(F.abs(F.col("naive") - F.col("y"))).alias("n"), F.count("*").alias("c")).first()
    assert m.c > 1000
    assert m.f < m.n
