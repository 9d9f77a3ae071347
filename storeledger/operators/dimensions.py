"""Date and store dimensions.

Rows of a dimension are derived from the merged tables of a delivery
(``date_dim_rows``, ``store_dim_rows``).  A stored dimension is maintained
either by inserting only unseen keys (``insert_new``, the incremental load) or
by a type-1 merge (``date_dim_upsert``, ``scd1_upsert``).  The ``*_over_deliveries`` functions give
the table after applying every delivery in order, computed in one pass from
the accepted rows of all deliveries instead of replaying them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.columns import any_differs, ts_value, date_key, holiday_text


def _ts(value):
    return ts_value(value)


def date_dim_rows(merged_sales: DataFrame, run_ts) -> DataFrame:
    """Distinct (date, holiday flag) pairs of dates that carry sales.

    A date whose rows carry different flags yields one row per flag.  This is
    not a calendar: dates without sales do not appear.
    """
    pairs = merged_sales.select("store_date", "isholiday").distinct()
    return pairs.select(date_key("store_date").alias("date_id"), "store_date",
                        holiday_text("isholiday").alias("isholiday"),
                        _ts(run_ts).alias("insert_date"), _ts(run_ts).alias("update_date"))


def store_dim_rows(merged_sales: DataFrame, merged_stores: DataFrame, run_ts) -> DataFrame:
    """One row per store and department seen in sales, with type and size.

    Pairs are made distinct before the join, so the join sees one row per
    pair instead of one per sales row; pairs of unlisted stores are dropped.
    """
    pairs = merged_sales.select("store_id", "dept_id").distinct()
    stores = merged_stores.select("store_id", "store_type", "store_size")
    return pairs.join(stores, "store_id").select(
        "store_id", "dept_id", "store_type", "store_size",
        _ts(run_ts).alias("insert_date"), _ts(run_ts).alias("update_date"))


def insert_new(target: DataFrame | None, source: DataFrame, keys: list[str],
               null_aware: bool = False) -> DataFrame:
    """Add source rows whose key is not yet in the target; keep the rest.

    Keys match NULL-safely by default.  ``null_aware=True`` gives SQL ``NOT IN``
    semantics instead: a NULL anywhere in the target's keys, or in the source
    row's key, keeps the source row out.
    """
    if target is None:
        return source
    cond = [source[k].eqNullSafe(target[k]) for k in keys]
    new = source.join(target.select(*keys), cond, "left_anti")
    if null_aware:
        any_null_src = None
        for k in keys:
            c = F.col(k).isNull()
            any_null_src = c if any_null_src is None else any_null_src | c
        new = new.where(~any_null_src)
        # One boolean: does any stored key contain a NULL?  If so NOT IN is
        # never true and nothing is inserted.
        target_null = target.where(
            F.greatest(*[F.col(k).isNull().cast("int") for k in keys]) == 1).limit(1)
        if target_null.count() > 0:
            new = new.limit(0)
    return target.unionByName(new.select(target.columns))


def scd1_upsert(target: DataFrame | None, source: DataFrame, keys: list[str],
                compare: list[str], run_ts) -> DataFrame:
    """Type-1 merge: changed rows take source values, new keys are inserted.

    A changed row keeps its insert_date and gets update_date ``run_ts``;
    unchanged and unmatched stored rows stay as they are.  The side is chosen
    by presence flags, not by coalescing, so an update to NULL is kept.
    """
    if target is None:
        return source
    t = target.select(*keys, *compare, "insert_date", "update_date", F.lit(True).alias("_t"))
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in compare], F.lit(True).alias("_s"))
    j = t.join(s, keys, "full_outer")
    in_t = F.col("_t").isNotNull()
    in_s = F.col("_s").isNotNull()
    changed = in_t & in_s & any_differs([F.col(c) for c in compare],
                                        [F.col(f"_s_{c}") for c in compare])
    take_src = ~in_t | changed
    out = [F.when(take_src, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in compare]
    return j.select(*keys, *out,
                    F.when(in_t, F.col("insert_date")).otherwise(_ts(run_ts)).alias("insert_date"),
                    F.when(take_src, _ts(run_ts)).otherwise(F.col("update_date")).alias("update_date"))


def date_dim_upsert(target: DataFrame | None, source: DataFrame, run_ts) -> DataFrame:
    """Type-1 merge of dates whose set of holiday flags changed.

    ``source`` has all rows of the dates it covers.  If they differ from the
    stored rows of a date (NULL equals NULL), they replace those, keep their
    earliest insert_date and get update_date ``run_ts``.  New dates are
    inserted; all other rows stay.
    """
    if target is None:
        return source

    def per_date(df: DataFrame, flags: str) -> DataFrame:  # at most three flags a date
        return df.groupBy("date_id").agg(
            F.sort_array(F.collect_set(F.struct("store_date", "isholiday"))).alias(flags),
            F.min("insert_date").alias(f"{flags}_since"))

    changed = (per_date(source, "new").join(per_date(target, "old"), "date_id", "left")
               .where(~F.col("new").eqNullSafe(F.col("old"))).select("date_id", "old_since"))
    rows = source.join(changed, "date_id").select(
        "date_id", "store_date", "isholiday", F.coalesce("old_since", _ts(run_ts)).alias("insert_date"),
        _ts(run_ts).alias("update_date"))
    return target.join(changed, "date_id", "left_anti").unionByName(rows)


# ---------------------------------------------------------------------------
# Dimensions after applying every delivery in order, from all accepted rows.
# ``sales_versions`` / ``store_versions`` hold at most one accepted row per key
# and delivery (the output of ingest); merged tables only ever gain keys.
# ---------------------------------------------------------------------------

def date_dim_incremental_over_deliveries(sales_versions: DataFrame) -> DataFrame:
    """Insert-only date dimension after all deliveries.

    A date enters at the first delivery t0 carrying it; as of t0 every merged
    row of that date comes from delivery t0, so its rows are the distinct flags
    delivered for the date at t0.  The heavy step is one distinct over
    (date, flag, delivery), which combines before the shuffle.
    """
    per_date = sales_versions.select("store_date", "isholiday", "loaded_at").distinct()
    first = per_date.groupBy("store_date").agg(F.min("loaded_at").alias("_t0"))
    rows = per_date.join(first, "store_date").where(F.col("loaded_at") == F.col("_t0"))
    return rows.select(date_key("store_date").alias("date_id"), "store_date",
                       holiday_text("isholiday").alias("isholiday"),
                       F.col("_t0").alias("insert_date"), F.col("_t0").alias("update_date"))


def _pair_entry_times(sales_versions: DataFrame, store_versions: DataFrame) -> DataFrame:
    """For each store-department pair: the first delivery at which both the
    pair has sales and its store is listed (when the dimension gains it)."""
    pairs = sales_versions.groupBy("store_id", "dept_id").agg(F.min("loaded_at").alias("_tp"))
    stores = store_versions.groupBy("store_id").agg(F.min("loaded_at").alias("_ts"))
    return pairs.join(stores, "store_id").select(
        "store_id", "dept_id", F.greatest("_tp", "_ts").alias("_tin"))


def store_dim_incremental_over_deliveries(sales_versions: DataFrame,
                                          store_versions: DataFrame) -> DataFrame:
    """Insert-only store dimension after all deliveries.

    Each pair keeps the store attributes as merged at the delivery that added
    it: the latest store row delivered at or before that time.
    """
    entry = _pair_entry_times(sales_versions, store_versions)
    sv = store_versions.select("store_id", F.col("loaded_at").alias("_tv"), "store_type", "store_size")
    cand = entry.join(sv, "store_id").where(F.col("_tv") <= F.col("_tin"))
    best = cand.groupBy("store_id", "dept_id", "_tin").agg(
        F.max(F.struct("_tv", "store_type", "store_size")).alias("_b"))
    return best.select("store_id", "dept_id", F.col("_b.store_type").alias("store_type"),
                       F.col("_b.store_size").alias("store_size"),
                       F.col("_tin").alias("insert_date"), F.col("_tin").alias("update_date"))


def store_changes(store_versions: DataFrame) -> DataFrame:
    """Store type or size changes between consecutive deliveries of a store.

    Merged store rows only change at deliveries that carry the store, so
    comparing each accepted row with the store's previous accepted row finds
    every change (NULL equal to NULL).
    """
    w = Window.partitionBy("store_id").orderBy("loaded_at")
    v = store_versions.select("store_id", "loaded_at",
                              F.lag("store_type").over(w).alias("old_type"),
                              F.col("store_type").alias("new_type"),
                              F.lag("store_size").over(w).alias("old_size"),
                              F.col("store_size").alias("new_size"),
                              F.row_number().over(w).alias("_rn"))
    differs = any_differs([F.col("old_type"), F.col("old_size")],
                          [F.col("new_type"), F.col("new_size")])
    return v.where((F.col("_rn") > 1) & differs).drop("_rn")
