"""Statistical models over the star: a sales regression and a weekly forecast.

The regression reduces the data to its normal equations in one aggregate:
every sum of products is an exact decimal sum, so the 6 x 6 system solved on
the driver is exact and its size does not depend on the data.
"""

from __future__ import annotations

import datetime as _dt
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import exact_mean, total_markdown

REGRESSION_TERMS = ["intercept", "store_temperature", "fuel_price", "cpi", "unemployment",
                    "total_markdown"]


def _solve_exact(a: list[list[Fraction]], b: list[Fraction]) -> list[Fraction] | None:
    """Gauss-Jordan elimination in rationals; None if the system is singular."""
    n = len(b)
    m = [row[:] + [b[i]] for i, row in enumerate(a)]
    for c in range(n):
        pivot = next((r for r in range(c, n) if m[r][c] != 0), None)
        if pivot is None:
            return None
        m[c], m[pivot] = m[pivot], m[c]
        for r in range(n):
            if r != c and m[r][c] != 0:
                f = m[r][c] / m[c][c]
                m[r] = [x - f * y for x, y in zip(m[r], m[c])]
    return [m[i][n] / m[i][i] for i in range(n)]


def sales_feature_regression(prepared_star: DataFrame) -> DataFrame:
    """Ordinary least squares of weekly sales on an intercept, temperature,
    fuel price, CPI, unemployment and total markdown.

    Rows missing sales or any regressor except the markdowns are left out
    (missing markdowns count as 0).  Returns term, coefficient, n_rows;
    coefficients are NULL when the regressors are collinear.
    """
    x_cols = ["store_temperature", "fuel_price", "cpi", "unemployment"]
    rows = prepared_star
    for c in ["store_weekly_sales"] + x_cols:
        rows = rows.where(F.col(c).isNotNull())
    xs = [F.lit(1).cast("decimal(1,0)")] + [F.col(c).cast("decimal(20,3)") for c in x_cols] + [
        total_markdown().cast("decimal(20,2)")]
    y = F.col("store_weekly_sales")
    k = len(xs)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(xs[i] * y).alias(f"xy_{i}"))
    sums = rows.agg(*aggs).first()
    n = sums["n"]
    spark = prepared_star.sparkSession
    coef = None
    if n:
        frac = lambda v: Fraction(str(v)) if v is not None else Fraction(0)
        a = [[frac(sums[f"xx_{min(i, j)}_{max(i, j)}"]) for j in range(k)] for i in range(k)]
        b = [frac(sums[f"xy_{i}"]) for i in range(k)]
        coef = _solve_exact(a, b)
    data = [(REGRESSION_TERMS[i], float(coef[i]) if coef else None, int(n)) for i in range(k)]
    return spark.createDataFrame(data, "term string, coefficient double, n_rows bigint")


def weekly_sales_forecast(merged_sales: DataFrame, merged_features: DataFrame,
                          horizon: int = 4, recent_weeks: int = 8,
                          as_of: _dt.date | str | None = None) -> DataFrame:
    """Sales forecast per store and department for the weeks after the last
    sales week.

    Seasonal naive with a level correction: the forecast for week d is the
    key's sales 52 weeks before d, scaled by the ratio of the key's mean
    sales over the last ``recent_weeks`` weeks to the mean over the same weeks
    a year earlier.  Without a year-ago value the recent mean is used.  Only
    keys with sales in the recent weeks are forecast.  ``as_of`` cuts the
    history at a date, for back-testing.  Each forecast week carries the
    store-week holiday flag when a feature row exists for it.
    """
    # Each row counts for its week-ending Friday (a few rows are dated on the
    # Saturday after it).
    week_end = F.next_day(F.date_sub("store_date", 7), "Fri")
    sales = (merged_sales.where(F.col("weekly_sales").isNotNull())
             .groupBy("store_id", "dept_id", week_end.alias("store_date"))
             .agg(F.sum("weekly_sales").alias("weekly_sales")))
    if as_of is not None:
        sales = sales.where(F.col("store_date") <= F.lit(as_of).cast("date"))
    last = sales.agg(F.max("store_date").alias("d")).first()["d"]
    spark = merged_sales.sparkSession
    schema = ("store_id bigint, dept_id bigint, store_date date, horizon int, "
              "forecast_sales double, method string, isholiday boolean")
    if last is None:
        return spark.createDataFrame([], schema)
    last_lit = F.lit(last).cast("date")
    span = 7 * recent_weeks
    key = ["store_id", "dept_id"]
    recent = (sales.where(F.col("store_date") > F.date_sub(last_lit, span))
              .groupBy(*key).agg(exact_mean("weekly_sales").alias("_recent")))
    year_ago = (sales.where((F.col("store_date") > F.date_sub(last_lit, span + 364))
                           & (F.col("store_date") <= F.date_sub(last_lit, 364)))
                .groupBy(*key).agg(exact_mean("weekly_sales").alias("_year_ago")))
    ratio = F.when(F.col("_year_ago") > 0, F.col("_recent") / F.col("_year_ago")).otherwise(F.lit(1.0))
    levels = recent.join(year_ago, key, "left").select(*key, "_recent", ratio.alias("_ratio"))
    weeks = levels.select(*key, "_recent", "_ratio",
                          F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    weeks = weeks.withColumn("store_date", F.date_add(last_lit, F.col("horizon") * 7))
    past = sales.select(*key, F.date_add("store_date", 364).alias("store_date"),
                        F.col("weekly_sales").cast("double").alias("_ly"))
    j = weeks.join(past, key + ["store_date"], "left")
    feats = merged_features.select("store_id", "store_date", "isholiday")
    j = j.join(feats, ["store_id", "store_date"], "left")
    seasonal = F.col("_ly").isNotNull()
    return j.select(*key, "store_date", F.col("horizon").cast("int"),
                    F.when(seasonal, F.col("_ly") * F.col("_ratio")).otherwise(F.col("_recent"))
                    .alias("forecast_sales"),
                    F.when(seasonal, "seasonal").otherwise("recent_mean").alias("method"),
                    "isholiday")
