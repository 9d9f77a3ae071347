"""Report tables over prepared gold or the prepared star.

Each function takes a DataFrame shaped like :func:`prepare_reporting`'s
output and returns the table its chart plots.  Sums are exact decimal sums
returned as double (0 for a group without values); means divide the exact
sum by the count of non-NULL values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.columns import exact_mean, exact_sum, total_markdown
from storeledger.operators.gold import bounded_broadcast
from storeledger.schemas import HOLIDAY_LABEL, NON_HOLIDAY_LABEL
from storeledger.session import materialize

SALES = "store_weekly_sales"

# Largest per-group statistics table shipped whole to every task (rows); a
# box plot has one row per store type, so real inputs stay far below this.
GROUP_STATS_BROADCAST_MAX_ROWS = 100_000


def _not_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond) if cond is not None else df


def sales_by_store_holiday(df: DataFrame) -> DataFrame:
    """Holiday and non-holiday sales per store; rows without a label are left
    out and a label with no rows gives 0.  Conditional sums in one aggregate
    replace a pivot, so no job is needed to discover the labels."""
    rows = _not_null(df, "store_id", "isholiday")
    return rows.groupBy("store_id").agg(
        exact_sum(F.when(F.col("isholiday") == HOLIDAY_LABEL, F.col(SALES))).alias("holiday_sales"),
        exact_sum(F.when(F.col("isholiday") == NON_HOLIDAY_LABEL, F.col(SALES))).alias("non_holiday_sales"))


def sales_by_temperature_year(df: DataFrame) -> DataFrame:
    """Scatter points: one row per input row with year, temperature and sales."""
    return _not_null(df, "year", "store_temperature", SALES).select("year", "store_temperature", SALES)


def sales_totals_by_temperature_year(df: DataFrame) -> DataFrame:
    """Total sales per year and temperature reading."""
    return (_not_null(df, "year", "store_temperature").groupBy("year", "store_temperature")
            .agg(exact_sum(SALES).alias("total_sales")))


def sales_by_store_size(df: DataFrame) -> DataFrame:
    """Mean weekly sales per store size; stores of equal size share a row."""
    return _not_null(df, "store_size").groupBy("store_size").agg(exact_mean(SALES).alias("avg_sales"))


def sales_by_type_month(df: DataFrame) -> DataFrame:
    """Total sales per store type and calendar month, pooled over years."""
    return (_not_null(df, "store_type", "month").groupBy("store_type", "month")
            .agg(exact_sum(SALES).alias("total_sales")))


def _store_weeks(df: DataFrame, *cols: Column) -> DataFrame:
    """One row per store-week present; all rows of a store-week carry the
    same features, so any row's values stand for it."""
    return df.groupBy("store_id", "store_date").agg(*[F.first(c).alias(n) for c, n in cols])


def markdown_by_year_store(df: DataFrame, per_store_week: bool = False) -> DataFrame:
    """Total promotional markdown per year and store.

    By default each row counts, so a store-week's markdown counts once per
    department row; ``per_store_week=True`` counts each store-week once.
    """
    rows = _not_null(df, "year", "store_id").select("year", "store_id", "store_date",
                                                    total_markdown().alias("_md"))
    if per_store_week:
        rows = _store_weeks(rows, (F.col("year"), "year"), (F.col("_md"), "_md"))
    return rows.groupBy("year", "store_id").agg(exact_sum("_md").alias("total_markdown"))


def fuel_price_by_year(df: DataFrame, per_store_week: bool = False) -> DataFrame:
    """Mean fuel price per year, weighted by department rows unless
    ``per_store_week=True``, which counts each store-week once."""
    rows = _not_null(df, "year").select("year", "store_id", "store_date", "fuel_price")
    if per_store_week:
        rows = _store_weeks(rows, (F.col("year"), "year"), (F.col("fuel_price"), "fuel_price"))
    return rows.groupBy("year").agg(exact_mean("fuel_price").alias("avg_fuel_price"))


def sales_over_time(df: DataFrame) -> DataFrame:
    """Total sales per week-ending date present; gaps are not filled."""
    return _not_null(df, "store_date").groupBy("store_date").agg(exact_sum(SALES).alias("total_sales"))


def sales_by_cpi(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Mean weekly sales per whole-number CPI, optionally also per ``by``."""
    return (_not_null(df, "cpi").groupBy("cpi", *by).agg(exact_mean(SALES).alias("avg_sales")))


def top_departments(df: DataFrame, k: int | None = 20, keep_null_dept: bool = False) -> DataFrame:
    """Total sales per department; with ``k`` only the k largest, ties going
    to the smaller dept_id.  ``k=None`` keeps every department."""
    rows = df if keep_null_dept else _not_null(df, "dept_id")
    totals = rows.groupBy("dept_id").agg(exact_sum(SALES).alias("total_sales"))
    if k is None:
        return totals
    return totals.orderBy(F.col("total_sales").desc(), F.col("dept_id").asc_nulls_last()).limit(k)


def calendar_rollup(df: DataFrame) -> DataFrame:
    """Total sales at date, month, year and grand-total levels."""
    g = df.rollup("year", "month", "store_date").agg(exact_sum(SALES).alias("total_sales"),
                                                     F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "date").when(F.col("_gid") == 1, "month")
             .when(F.col("_gid") == 3, "year").otherwise("total"))
    return g.select(level.alias("level"), "year", "month", "store_date", "total_sales")


# ---------------------------------------------------------------------------
# Box-plot statistics
# ---------------------------------------------------------------------------

QUARTILES = (0.25, 0.5, 0.75)


def value_counts(values: DataFrame, by: list[str]) -> DataFrame:
    """Distinct values per group with their multiplicity ``c``.

    The compact form every statistic below is computed from; it combines
    copies before the shuffle, so a value held by a third of all rows is one
    row here.  It is written once to shared storage because several small
    aggregates are read from it.
    """
    return materialize(values.groupBy(*by, "v").agg(F.count(F.lit(1)).alias("c")), "value-counts")


def order_statistics(vc: DataFrame, by: list[str], probs=QUARTILES,
                     buckets: int = 256) -> DataFrame:
    """Exact linear quantiles per group, without gathering a group in one task.

    ``vc`` holds the group columns, distinct double values ``v`` and their
    counts ``c`` (see :func:`value_counts`).  Quantile p sits at position
    h = (n-1)p between the order statistics x_floor(h) and x_ceil(h).  The
    distinct values of each group are cut into about ``buckets`` ranges at
    approximate quantiles; counts per range give the range holding each wanted
    rank, and only those few ranges are sorted.  Returns the group columns, n
    and one column ``q{i}`` per probability.
    """
    cuts = [i / buckets for i in range(1, buckets)]
    splits = vc.groupBy(*by).agg(
        F.percentile_approx("v", cuts, 10 * buckets).alias("_splits"),
        F.sum("c").alias("n"))
    # Small per-group tables are written once, so the size checks before
    # broadcasting them do not recompute the sketches.
    splits = bounded_broadcast(materialize(splits, "quantile-splits"), GROUP_STATS_BROADCAST_MAX_ROWS)
    vcb = vc.join(splits.select(*by, "_splits"), by).select(
        *by, "v", "c", F.size(F.filter("_splits", lambda s: s < F.col("v"))).alias("_b"))
    per_bucket = vcb.groupBy(*by, "_b").agg(F.sum("c").alias("_bc"))
    wb = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = per_bucket.select(*by, "_b", "_bc", (F.sum("_bc").over(wb) - F.col("_bc")).alias("_start"))
    h = [(F.col("n") - 1) * F.lit(p) for p in probs]
    wanted = splits.select(*by, "n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.floor(hp).cast("bigint").alias("lo"),
                 F.ceil(hp).cast("bigint").alias("hi"), hp.alias("h"))
        for i, hp in enumerate(h)])).alias("_w"))
    ranks = wanted.select(*by, F.explode(F.array(F.col("_w.lo"), F.col("_w.hi"))).alias("rank")).distinct()
    located = (ranks.join(starts, by)
               .where((F.col("rank") >= F.col("_start")) & (F.col("rank") < F.col("_start") + F.col("_bc")))
               .select(*by, "_b", "rank", (F.col("rank") - F.col("_start")).alias("_local")))
    located = bounded_broadcast(materialize(located, "quantile-ranks"), GROUP_STATS_BROADCAST_MAX_ROWS)
    needed = vcb.join(located.select(*by, "_b").distinct(), by + ["_b"], "left_semi")
    wv = Window.partitionBy(*by, "_b").orderBy("v").rowsBetween(Window.unboundedPreceding,
                                                                Window.currentRow)
    cum = needed.select(*by, "_b", "v", "c", F.sum("c").over(wv).alias("_end"))
    picked = (cum.join(located, by + ["_b"])
              .where((F.col("_local") >= F.col("_end") - F.col("c")) & (F.col("_local") < F.col("_end")))
              .select(*by, "rank", "v"))
    lo = picked.select(*by, F.col("rank").alias("_lo"), F.col("v").alias("_x_lo"))
    hi = picked.select(*by, F.col("rank").alias("_hi"), F.col("v").alias("_x_hi"))
    w = wanted.select(*by, "n", F.col("_w.i").alias("i"), F.col("_w.lo").alias("_lo"),
                      F.col("_w.hi").alias("_hi"), F.col("_w.h").alias("_h"))
    q = (w.join(lo, by + ["_lo"]).join(hi, by + ["_hi"])
         .select(*by, "n", "i", (F.col("_x_lo") + (F.col("_h") - F.floor("_h"))
                                 * (F.col("_x_hi") - F.col("_x_lo"))).alias("q")))
    return q.groupBy(*by).agg(F.first("n").alias("n"),
                              *[F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"q{i}")
                                for i in range(len(probs))])


def approx_quartiles(values: DataFrame, by: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate q1, median, q3 per group from mergeable sketches, with exact n.

    The rank error is at most 1/accuracy of n.
    """
    return values.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", list(QUARTILES), accuracy).alias("_q")).select(
        *by, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(3)])


def _type_values(df: DataFrame) -> DataFrame:
    return (_not_null(df, "store_type", SALES)
            .select("store_type", F.col(SALES).cast("double").alias("v")))


def _fences(stats: DataFrame, whis: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return stats.select("*", (F.col("q1") - whis * iqr).alias("_lf"), (F.col("q3") + whis * iqr).alias("_uf"))


def box_stats(df: DataFrame, whis: float = 1.5, exact: bool = True) -> DataFrame:
    """Box-plot statistics of weekly sales per store type.

    n, quartiles, whiskers (furthest values within ``whis`` IQR of the box,
    never inside it) and the count of values strictly beyond the fences.
    ``exact=False`` uses approximate quartiles for very large inputs; the
    whiskers and outlier count then follow exactly from those quartiles.
    Everything is computed from the per-type value counts.
    """
    if exact:
        vc = value_counts(_type_values(df), ["store_type"])
        q = order_statistics(vc, ["store_type"])
    else:
        # Stored, since the sketches and the counts would each compute ``df`` again.
        values = materialize(_type_values(df), "box-values")
        q = approx_quartiles(values, ["store_type"])
        vc = values.groupBy("store_type", "v").agg(F.count(F.lit(1)).alias("c"))
    stats = _fences(q.select("store_type", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                             F.col("q2").alias("q3")), whis)
    stats = bounded_broadcast(materialize(stats, "box-stats"), GROUP_STATS_BROADCAST_MAX_ROWS)
    j = vc.join(stats.select("store_type", "_lf", "_uf"), "store_type")
    ext = j.groupBy("store_type").agg(
        F.min(F.when(F.col("v") >= F.col("_lf"), F.col("v"))).alias("_wl"),
        F.max(F.when(F.col("v") <= F.col("_uf"), F.col("v"))).alias("_wh"),
        F.coalesce(F.sum(F.when((F.col("v") < F.col("_lf")) | (F.col("v") > F.col("_uf")),
                                F.col("c"))), F.lit(0)).alias("n_outliers"))
    return stats.join(ext, "store_type").select(
        "store_type", F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
        F.least("_wl", "q1").alias("whisker_low"), F.greatest("_wh", "q3").alias("whisker_high"),
        F.col("n_outliers").cast("bigint").alias("n_outliers"))


def box_outliers(df: DataFrame, whis: float = 1.5) -> DataFrame:
    """Every row whose weekly sales lie strictly beyond its store type's fences."""
    # Stored, since the fences and the final filter would each compute ``df`` again.
    rows = materialize(_not_null(df, "store_type", SALES).select(
        "store_type", "store_id", "dept_id", "store_date", "isholiday", SALES), "box-rows")
    vc = value_counts(_type_values(rows), ["store_type"])
    q = order_statistics(vc, ["store_type"], probs=(0.25, 0.75))
    stats = _fences(q.select("store_type", F.col("q0").alias("q1"), F.col("q1").alias("q3")), whis)
    stats = bounded_broadcast(materialize(stats.select("store_type", "_lf", "_uf"), "box-fences"),
                              GROUP_STATS_BROADCAST_MAX_ROWS)
    v = F.col(SALES).cast("double")
    return rows.join(stats, "store_type").where((v < F.col("_lf")) | (v > F.col("_uf"))).select(
        "store_type", "store_id", "dept_id", "store_date", "isholiday", SALES)
