"""How far holidays and markdowns raise the sales of each department."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from storeledger.functions.columns import total_markdown
from storeledger.schemas import STORE_DEPT_KEY

#: Ordinary weeks count for a holiday up to this many days before and after it.
AROUND_DAYS = 28
#: The stores of a department are summed up in this many groups, side by side.
STORE_GROUPS = 64
#: Markdowns vary by themselves if more than this share of their squares within stores is left.
LEAST_SHARE = 1e-9

SUMS = ("dept_id bigint, dates array<int>, links array<double>, markdown array<double>, sales array<double>, "
        "markdown_2 double, markdown_sales double, n_rows bigint, n_stores bigint")


def _mean_over(value: Column, window: WindowSpec) -> Column:
    """The mean of exact decimals in a window, as double; NULL without any."""
    return F.try_divide(F.sum(value).over(window).cast("double"), F.count(value).over(window).cast("double"))


def holiday_lift(merged_sales: DataFrame) -> DataFrame:
    """Sales of each department and holiday against the same stores' ordinary weeks around it.

    The usual amount of a store is its mean over ordinary weeks at most 28 days
    away; stores without such weeks are left out, as are rows without an
    amount or a holiday flag.  The window holds the weeks of one store and department.
    """
    day = F.unix_date("store_date")
    around = Window.partitionBy(*STORE_DEPT_KEY).orderBy(day).rangeBetween(-AROUND_DAYS, AROUND_DAYS)
    usual = merged_sales.where("weekly_sales is not null and isholiday is not null").select(
        "*", _mean_over(F.when(~F.col("isholiday"), F.col("weekly_sales")), around).alias("usual"))
    return (usual.where("isholiday and usual is not null").groupBy("dept_id", "store_date").agg(
        F.count("*").alias("n_stores"), F.sum("weekly_sales").cast("decimal(20,2)").alias("holiday_sales"),
        F.sum("usual").alias("usual_sales"))
        .withColumn("lift", F.try_divide(F.col("holiday_sales").cast("double"), "usual_sales") - 1))


def _sums_of_stores(rows: pd.DataFrame) -> pd.DataFrame:
    """What some stores of a department add to the equations of its week levels.

    Taking the mean of each store off its rows removes the store levels.  What
    couples the week levels then are the stores that report in both weeks.
    """
    dates, week = np.unique(rows["day"].to_numpy(), return_inverse=True)
    stores, store = np.unique(rows["store_id"].to_numpy(), return_inverse=True)
    n = np.bincount(store)
    within = [v - (np.bincount(store, v) / n)[store] for v in (rows["markdown"].to_numpy(), rows["sales"].to_numpy())]
    reports = np.zeros((len(stores), len(dates)))
    np.add.at(reports, (store, week), 1.0)
    links = np.diag(np.bincount(week).astype(float)) - reports.T @ (reports / n[:, None])
    return pd.DataFrame({
        "dept_id": [rows["dept_id"].iloc[0]], "dates": [dates], "links": [links.ravel()],
        "markdown": [np.bincount(week, within[0])], "sales": [np.bincount(week, within[1])],
        "markdown_2": [within[0] @ within[0]], "markdown_sales": [within[0] @ within[1]],
        "n_rows": [len(rows)], "n_stores": [len(stores)]})


def _lift(parts: pd.DataFrame) -> pd.DataFrame:
    """Solve the week levels of a department and relate what they leave of sales and markdowns."""
    dates = np.unique(np.concatenate(parts["dates"].to_list()))
    links, sides = np.zeros((len(dates), len(dates))), np.zeros((len(dates), 2))
    for part in parts.itertuples():
        at = np.searchsorted(dates, part.dates)
        links[np.ix_(at, at)] += np.reshape(part.links, (len(at), len(at)))
        sides[at] += np.stack([part.markdown, part.sales], axis=1)
    levels = np.linalg.lstsq(links, sides[:, 0], rcond=1e-11)[0]
    all_markdown = parts["markdown_2"].sum()
    own_markdown = all_markdown - levels @ sides[:, 0]
    lift = None
    if own_markdown > LEAST_SHARE * all_markdown:
        lift = (parts["markdown_sales"].sum() - levels @ sides[:, 1]) / own_markdown
    return pd.DataFrame({"dept_id": [parts["dept_id"].iloc[0]], "lift": pd.Series([lift], dtype="float64"),
                         "n_rows": [parts["n_rows"].sum()], "n_stores": [parts["n_stores"].sum()]})


def markdown_lift(fact: DataFrame) -> DataFrame:
    """The rise of each department's weekly sales per dollar of markdown.

    Least squares with a level for each store and each week beside the lift.
    lift is NULL if several values fit equally well, as where markdowns differ
    only between stores or only between weeks.

    The store levels are taken out store by store, in groups of stores that
    many tasks work on.  Each group leaves one matrix over the weeks, whose
    size follows the calendar and not the number of stores; the few matrices
    of a department are added up and solved in one task.
    """
    rows = fact.where("store_weekly_sales is not null").select(
        "dept_id", "store_id", F.unix_date("store_date").alias("day"),
        F.col("store_weekly_sales").cast("double").alias("sales"), total_markdown().cast("double").alias("markdown"))
    group = F.pmod(F.xxhash64("store_id"), F.lit(STORE_GROUPS)).alias("stores")
    return (rows.groupBy("dept_id", group).applyInPandas(_sums_of_stores, SUMS)
            .groupBy("dept_id").applyInPandas(_lift, "dept_id bigint, lift double, n_rows bigint, n_stores bigint"))
