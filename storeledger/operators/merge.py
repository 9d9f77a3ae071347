"""Raw-table merges: each delivery replaces the rows of the keys it carries.

Two equivalent forms are provided:

* ``upsert`` applies one delivery to a stored table (the incremental load);
* ``latest_as_of`` computes the merged table as of any delivery time directly
  from all accepted rows, because after applying deliveries in order a key
  holds the row of the latest delivery that carried it.

The second form needs one aggregation per key and is what backfills and
reloads use; tests check that both agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import ts_value
from storeledger.operators.ingest import Store, _single_value, not_stored
from storeledger.schemas import FEATURE_MEASURES, RAW_FEATURES_COLUMNS, STORE_WEEK_KEY


def latest_as_of(versions: DataFrame, key: list[str], as_of=None,
                 order_col: str = "loaded_at") -> DataFrame:
    """Per key, the row with the greatest ``order_col`` not after ``as_of``.

    ``versions`` has at most one row per key and ``order_col``.  Each value is
    taken with ``max_by`` on ``order_col`` (NULL values included), which Spark
    hash-aggregates and combines before the shuffle, so a key with many
    versions never gathers them in one place.
    """
    if as_of is not None:
        versions = versions.where(F.col(order_col) <= ts_value(as_of))
    values = [c for c in versions.columns if c not in key and c != order_col]
    return versions.groupBy(*key).agg(
        *[F.max_by(c, order_col).alias(c) for c in values], F.max(order_col).alias(order_col))


def upsert(target: DataFrame | None, delivery: DataFrame, key: list[str]) -> DataFrame:
    """Apply one delivery to a stored table: its keys replace, others stay."""
    if target is None:
        return delivery
    kept = target.join(delivery.select(*key), key, "left_anti")
    return kept.unionByName(delivery.select(target.columns))


def feature_versions(accepted_features: DataFrame, stored: Store = not_stored):
    """One feature row per store-week and delivery, and the conflicts skipped.

    Copies of a store-week within one delivery that agree on all measures and
    the holiday flag count once; if they differ the store-week is skipped for
    that delivery and reported.  Returns (versions, conflicts).
    """
    values = FEATURE_MEASURES + ["isholiday"]
    versions, conflicts = _single_value(accepted_features, STORE_WEEK_KEY + ["loaded_at"], values, stored)
    return versions.select(RAW_FEATURES_COLUMNS), conflicts
