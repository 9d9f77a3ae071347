"""The fact source and its type-2 version history.

``fact_source`` joins merged sales to merged store-week features.  The history
keeps one version per key and period of unchanged measures, with validity
``[valid_from, valid_to)``; the open version has a NULL ``valid_to``.

``scd2_init`` / ``scd2_apply`` maintain a stored history one delivery at a
time.  ``history_over_deliveries`` gives the history after every delivery in
one pass: sales and features are first reduced to the periods in which they
stay the same, and every overlap of two such periods is a version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.columns import any_differs, ts_value
from storeledger.schemas import (FACT_COLUMNS, FACT_FEATURES, FACT_MEASURES,
                                 FACT_SOURCE_COLUMNS, HISTORY_COLUMNS, MARKDOWNS, SALES_KEY,
                                 STORE_WEEK_KEY)

# Raw feature column -> fact column.
_FEATURE_TO_FACT = {"fuel_price": "fuel_price", "temperature": "store_temperature",
                    "unemployment": "unemployment", "cpi": "cpi",
                    **{m: m for m in MARKDOWNS}}


# Up to so many different feature rows of a store-week, each is compared with
# each period of a sales row; beyond it, a timeline per fact key is cheaper.
MAX_COMPARED_PERIODS = 16


def _ts(value):
    return ts_value(value)


def fact_source(merged_sales: DataFrame, merged_features: DataFrame, run_ts) -> DataFrame:
    """Sales rows with their store-week features; sales without features drop.

    Renames weekly_sales to store_weekly_sales and temperature to
    store_temperature and drops both holiday flags.
    """
    s = merged_sales.select(*SALES_KEY, F.col("weekly_sales").alias("store_weekly_sales"))
    f = merged_features.select(*STORE_WEEK_KEY, *[F.col(r).alias(c) for r, c in _FEATURE_TO_FACT.items()])
    return s.join(f, STORE_WEEK_KEY).select(
        *[F.col(c) for c in FACT_SOURCE_COLUMNS[:-2]],
        _ts(run_ts).alias("insert_date"), _ts(run_ts).alias("update_date"))


def sales_without_features(merged_sales: DataFrame, merged_features: DataFrame) -> DataFrame:
    """Merged sales rows that the fact load drops for lack of a feature row."""
    return merged_sales.join(merged_features.select(*STORE_WEEK_KEY), STORE_WEEK_KEY,
                             "left_anti").select(*SALES_KEY, "weekly_sales")


def scd2_init(source: DataFrame, run_ts) -> DataFrame:
    """First history: every source row is an open version from ``run_ts``."""
    return source.select(*[F.col(c) for c in FACT_SOURCE_COLUMNS[:-2]],
                         *[_ts(run_ts).alias(c) for c in ("insert_date", "update_date", "valid_from")],
                         F.lit(None).cast("timestamp").alias("valid_to"))


def scd2_apply(history: DataFrame, source: DataFrame, run_ts) -> DataFrame:
    """Apply one delivery's fact source to the history.

    A changed key's open version closes at ``run_ts`` and a new version opens
    at the same instant; a new key opens a version; unchanged and missing
    keys keep their open version; closed versions never change.  One full
    outer join of the open versions with the source decides every key.  The
    caller must not apply a delivery that is not later than the last one
    applied.
    """
    open_v = history.where(F.col("valid_to").isNull())
    closed = history.where(F.col("valid_to").isNotNull())
    o = open_v.select(*[F.col(c).alias(f"_o_{c}") for c in HISTORY_COLUMNS])
    s = source.select(*SALES_KEY, *FACT_MEASURES, F.lit(True).alias("_in_s"))
    j = o.join(s, [F.col(f"_o_{k}").eqNullSafe(F.col(k)) for k in SALES_KEY], "full_outer")
    in_o = F.col("_o_valid_from").isNotNull()
    in_s = F.col("_in_s").isNotNull()
    changed = in_o & in_s & any_differs([F.col(f"_o_{c}") for c in FACT_MEASURES],
                                        [F.col(c) for c in FACT_MEASURES])
    still_open = j.where(in_o & ~changed).select(*[F.col(f"_o_{c}").alias(c) for c in HISTORY_COLUMNS])
    now_closed = j.where(changed).select(*[F.col(f"_o_{c}").alias(c) for c in HISTORY_COLUMNS[:-1]],
                                         _ts(run_ts).alias("valid_to"))
    opened = j.where(in_s & (~in_o | changed)).select(
        *[F.col(c) for c in FACT_SOURCE_COLUMNS[:-2]],
        *[_ts(run_ts).alias(c) for c in ("insert_date", "update_date", "valid_from")],
        F.lit(None).cast("timestamp").alias("valid_to"))
    return closed.unionByName(now_closed).unionByName(still_open).unionByName(opened)


def delivery_events(sales_versions: DataFrame, feature_versions: DataFrame) -> DataFrame:
    """What each delivery says about each fact key: its sales (``_s``) or its features (``_f``).

    A key has one row for each of its sales versions and for each feature
    version of its store-week, however often both are sent.
    """
    s_type = "struct<store_weekly_sales:decimal(10,2)>"
    feat_struct = F.struct(*[F.col(r).alias(c) for r, c in _FEATURE_TO_FACT.items()])
    sales = sales_versions.select(
        *SALES_KEY, "loaded_at",
        F.struct(F.col("weekly_sales").alias("store_weekly_sales")).cast(s_type).alias("_s"))
    # One feature event per fact key and feature version of its store-week.
    feats = (feature_versions.select(*STORE_WEEK_KEY, "loaded_at", feat_struct.alias("_f"))
             .join(sales_versions.select(*SALES_KEY).distinct(), STORE_WEEK_KEY)
             .select(*SALES_KEY, "loaded_at", "_f"))
    return (sales.select(*SALES_KEY, "loaded_at", "_s",
                         F.lit(None).cast(feats.schema["_f"].dataType).alias("_f"))
            .unionByName(feats.select(*SALES_KEY, "loaded_at", F.lit(None).cast(s_type).alias("_s"), "_f")))


def _periods(versions: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Each key's periods ``[_from, _to)`` of equal values; the last one has a NULL ``_to``."""
    w = Window.partitionBy(*key).orderBy("loaded_at")
    compared = versions.select(*key, *values, "loaded_at", F.lag(F.struct(*values)).over(w).alias("_p"))
    starts = compared.where(F.col("_p").isNull() | any_differs(
        [F.col(c) for c in values], [F.col(f"_p.{c}") for c in values]))
    return starts.select(*key, *values, F.col("loaded_at").alias("_from"), F.lead("loaded_at").over(w).alias("_to"))


def _more_than(n: int, rows: DataFrame) -> DataFrame:
    """The store-weeks with more than ``n`` rows."""
    return rows.groupBy(*STORE_WEEK_KEY).count().where(F.col("count") > n).select(*STORE_WEEK_KEY)


def history_over_deliveries(sales_versions: DataFrame, feature_versions: DataFrame) -> DataFrame:
    """The version history after applying every delivery in order.

    ``sales_versions`` holds at most one accepted sales row per key and
    delivery; ``feature_versions`` one non-conflicting feature row per
    store-week and delivery.  A key's source row as of t is its latest sales
    row and its store-week's latest feature row up to t; it exists once both
    exist.  Because merged tables never lose keys, no key goes missing.

    Wherever one period of a key's sales or features ends and the next begins,
    a measure changes, so the overlaps are the versions and need no further
    comparison.  Features, which all departments of a store-week share, are
    joined last and never sorted with the sales.
    """
    # Store and date lead the window's key, so its order serves the join too.
    sales = _periods(
        sales_versions.select(*SALES_KEY, F.col("weekly_sales").alias("store_weekly_sales"), "loaded_at")
        .repartition(*STORE_WEEK_KEY), [*STORE_WEEK_KEY, "dept_id"], ["store_weekly_sales"])
    features = _periods(
        feature_versions.select(*STORE_WEEK_KEY, *[F.col(r).alias(c) for r, c in _FEATURE_TO_FACT.items()], "loaded_at")
        .repartition(*STORE_WEEK_KEY), STORE_WEEK_KEY, FACT_FEATURES).withColumnsRenamed({"_from": "_f_from", "_to": "_f_to"})
    often = _more_than(MAX_COMPARED_PERIODS, feature_versions)
    restated = not often.isEmpty()
    if restated:
        often = _more_than(MAX_COMPARED_PERIODS, features)  # fewer, if the same rows are sent again and again
        features = features.join(often, STORE_WEEK_KEY, "left_anti")
    overlap = ((F.col("_to").isNull() | (F.col("_f_from") < F.col("_to")))
               & (F.col("_f_to").isNull() | (F.col("_from") < F.col("_f_to"))))
    versions = sales.join(features, STORE_WEEK_KEY).where(overlap).select(
        *SALES_KEY, *FACT_MEASURES, F.greatest("_from", "_f_from").alias("valid_from"),
        F.least("_to", "_f_to").alias("valid_to"))  # least() passes over NULL, the end of an open period
    if restated:
        versions = versions.unionByName(_timeline_versions(
            sales_versions.join(often, STORE_WEEK_KEY, "left_semi"), feature_versions.join(often, STORE_WEEK_KEY, "left_semi")))
    return versions.select(*[F.col(c) for c in FACT_SOURCE_COLUMNS[:-2]],
                           F.col("valid_from").alias("insert_date"),
                           F.col("valid_from").alias("update_date"),
                           "valid_from", "valid_to")


def _timeline_versions(sales_versions: DataFrame, feature_versions: DataFrame) -> DataFrame:
    """The versions of fact keys from one timeline of sales and features per key.

    Its work grows with the deliveries of a key, however often both change.
    """
    events = delivery_events(sales_versions, feature_versions)
    # A RANGE frame makes every event of one delivery see all of that
    # delivery's values, so ties need no separate combine step; the repeated
    # rows of one delivery carry equal values, so at most the first of them
    # differs from its predecessor and opens a version.
    w = Window.partitionBy(*SALES_KEY).orderBy("loaded_at")
    upto = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    carried = events.select(*SALES_KEY, "loaded_at",
                            F.last("_s", ignorenulls=True).over(upto).alias("_s"),
                            F.last("_f", ignorenulls=True).over(upto).alias("_f"))
    present = carried.where(F.col("_s").isNotNull() & F.col("_f").isNotNull()).select(
        *SALES_KEY, "loaded_at", F.col("_s.store_weekly_sales").alias("store_weekly_sales"),
        *[F.col(f"_f.{c}").alias(c) for c in FACT_FEATURES])
    prev = F.lag(F.struct(*FACT_MEASURES)).over(w)
    cmp = present.select("*", prev.alias("_p"))
    starts = cmp.where(F.col("_p").isNull() | any_differs(
        [F.col(c) for c in FACT_MEASURES], [F.col(f"_p.{c}") for c in FACT_MEASURES]))
    return starts.select(*SALES_KEY, *FACT_MEASURES, F.col("loaded_at").alias("valid_from"),
                         F.lead("loaded_at").over(w).alias("valid_to"))


def history_changes(history: DataFrame, delivery_list: list) -> DataFrame:
    """Status of every key at each delivery after the first.

    'new' at the delivery that first gives the key a source row, 'changed'
    where a version opens later, 'unchanged' otherwise.  A key's versions are
    few (at most one per delivery), so they are gathered per key.
    """
    if not delivery_list:
        return history.sparkSession.createDataFrame(
            [], "loaded_at timestamp, store_id bigint, dept_id bigint, store_date date, status string")
    first_delivery = min(delivery_list)
    per_key = history.groupBy(*SALES_KEY).agg(F.min("valid_from").alias("_t0"),
                                             F.collect_set("valid_from").alias("_starts"))
    all_t = F.array(*[ts_value(t) for t in sorted(delivery_list)])
    t_first = ts_value(first_delivery)
    rows = per_key.select(*SALES_KEY, "_t0", "_starts",
                          F.explode(F.filter(all_t, lambda t: (t >= F.col("_t0")) & (t > t_first)))
                          .alias("loaded_at"))
    status = (F.when(F.col("loaded_at") == F.col("_t0"), F.lit("new"))
              .when(F.array_contains("_starts", F.col("loaded_at")), F.lit("changed"))
              .otherwise(F.lit("unchanged")))
    return rows.select("loaded_at", *SALES_KEY, status.alias("status"))


def current_fact(history: DataFrame) -> DataFrame:
    """Open versions, with validity exposed as vrsn_start_date / vrsn_end_date."""
    return as_fact(history.where(F.col("valid_to").isNull()))


def as_fact(versions: DataFrame) -> DataFrame:
    return versions.select(*[F.col(c) for c in FACT_COLUMNS[:-2]],
                           F.col("valid_from").alias("vrsn_start_date"),
                           F.col("valid_to").alias("vrsn_end_date"))


def fact_as_of(history: DataFrame, instant) -> DataFrame:
    """The fact as it stood at ``instant``: versions valid at that time."""
    t = _ts(instant)
    valid = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return as_fact(history.where(valid))


def restated_sales(history: DataFrame) -> DataFrame:
    """Every change of weekly sales between consecutive versions of a key."""
    w = Window.partitionBy(*SALES_KEY).orderBy("valid_from")
    v = history.select(*SALES_KEY, "valid_from", "valid_to",
                       F.col("store_weekly_sales").alias("old_sales"),
                       F.lead("valid_from").over(w).alias("_next_from"),
                       F.lead("store_weekly_sales").over(w).alias("new_sales"))
    return v.where(F.col("_next_from").isNotNull()
                   & (F.col("_next_from") == F.col("valid_to"))
                   & ~F.col("old_sales").eqNullSafe(F.col("new_sales"))).select(
        *SALES_KEY, F.col("valid_to").alias("changed_at"), "old_sales", "new_sales")


def history_problems(history: DataFrame) -> DataFrame:
    """Keys whose versions break the history's laws.

    'open_count': not exactly one open version.  'gap_or_overlap': ordered by
    valid_from, a closed version's valid_to differs from the next valid_from,
    an open version is followed by another, or valid_from repeats.
    """
    open_count = (history.groupBy(*SALES_KEY)
                  .agg(F.count(F.when(F.col("valid_to").isNull(), 1)).alias("_n"))
                  .where(F.col("_n") != 1).select(*SALES_KEY, F.lit("open_count").alias("problem")))
    w = Window.partitionBy(*SALES_KEY).orderBy("valid_from")
    v = history.select(*SALES_KEY, "valid_from", "valid_to",
                       F.lead("valid_from").over(w).alias("_next"),
                       F.lag("valid_from").over(w).alias("_prev"))
    bad = ((F.col("_next").isNotNull()
            & (F.col("valid_to").isNull() | (F.col("valid_to") != F.col("_next"))))
           | (F.col("_prev") == F.col("valid_from")))
    gaps = v.where(bad).select(*SALES_KEY, F.lit("gap_or_overlap").alias("problem")).distinct()
    return open_count.unionByName(gaps)
