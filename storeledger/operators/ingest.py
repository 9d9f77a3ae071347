"""Typed raw rows from landed feeds, with a quarantine of rejected input rows.

Every ingest returns an :class:`IngestResult`: the accepted typed rows and the
rejected input rows with a reason.  Decisions about repeats and conflicting
copies are made with one grouped aggregation per natural key and delivery
(partial aggregation before the shuffle), never by collecting a key's rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.functions.columns import strip_whitespace
from storeledger.functions.csv_fields import (clean_field, parse_field, parse_whole_number,
                                              split_fields, strip_line_end)
from storeledger.schemas import (FEATURE_FIELDS, RAW_SALES_COLUMNS, RAW_STORES_COLUMNS,
                                 STORE_TYPE_MAX_LEN)

QUARANTINE_COLUMNS = ["feed", "loaded_at", "reason", "record"]

# Stores an intermediate result and reads it back, for callers that use both the
# accepted and the rejected rows and don't want to compute what they share twice.
Store = Callable[[DataFrame], DataFrame]


def not_stored(df: DataFrame) -> DataFrame:
    return df


@dataclass
class IngestResult:
    accepted: DataFrame
    rejected: DataFrame  # feed, loaded_at, reason, record (the input row as JSON text)


def _states(df: DataFrame, value: str) -> list:
    """Conditions of which exactly one holds in every row: NULL, or what else is told apart by a flag."""
    c = F.col(value)
    return [c.isNull(), c, ~c] if df.schema[value].dataType == T.BooleanType() else [c.isNull(), c.isNotNull()]


def _single_value(df: DataFrame, key: list[str], values: list[str], stored: Store = not_stored):
    """Group rows by key: the shared value when all copies agree, else ambiguous.

    Returns (agreed, ambiguous_keys).  Copies agree when, for every value
    column, its minimum equals its maximum and it is NULL in none or all of
    the rows.  Which columns were NULL, and what boolean columns held, is
    gathered in the bits of one number, so the partial results that are
    combined before the shuffle and sent through it stay narrow.
    """
    bits, aggs, agree, shared = [], [], None, []
    for v in values:
        states = _states(df, v)
        first = len(bits)
        bits += states
        held = [F.col("_seen").bitwiseAND(F.lit(1 << (first + i))) != 0 for i in range(len(states))]
        ok = sum((h.cast("int") for h in held[1:]), held[0].cast("int")) == 1
        if len(states) == 3:
            shared.append(F.when(~held[0], held[1]).alias(v))
        else:
            aggs += [F.min(v).alias(f"_lo_{v}"), F.max(v).alias(f"_hi_{v}")]
            ok = ok & F.col(f"_lo_{v}").eqNullSafe(F.col(f"_hi_{v}"))
            shared.append(F.col(f"_lo_{v}").alias(v))
        agree = ok if agree is None else agree & ok
    seen = [F.when(F.coalesce(state, F.lit(False)), F.lit(1 << i)).otherwise(F.lit(0)) for i, state in enumerate(bits)]
    g = df.groupBy(*key).agg(F.bit_or(sum(seen[1:], seen[0]).cast("bigint")).alias("_seen"), *aggs)
    judged = stored(g.select(*key, *shared, agree.alias("_agree")))
    return judged.where("_agree").drop("_agree"), stored(judged.where("not _agree").select(*key))


def _quarantine(df: DataFrame, feed: str, reason, columns: list[str]) -> DataFrame:
    return df.select(F.lit(feed).alias("feed"), "loaded_at",
                     (F.lit(reason) if isinstance(reason, str) else reason).alias("reason"),
                     F.to_json(F.struct(*columns)).alias("record"))


def ingest_stores(store_feed: DataFrame) -> IngestResult:
    """Typed raw store rows.

    store_type loses surrounding white space (case kept; empty becomes NULL).
    Rows whose type is longer than the column allows are rejected
    ('type_too_long').  Copies equal after trimming count once; a store with
    different rows in one delivery is rejected as 'ambiguous_key'.
    """
    trimmed = strip_whitespace("store_type")
    rows = store_feed.select("store_id", F.when(trimmed != "", trimmed).alias("store_type"),
                             "store_size", "loaded_at")
    too_long = F.coalesce(F.length("store_type") > STORE_TYPE_MAX_LEN, F.lit(False))
    fits = rows.where(~too_long)
    agreed, ambiguous = _single_value(fits, ["store_id", "loaded_at"],
                                      ["store_type", "store_size"])
    accepted = agreed.select(RAW_STORES_COLUMNS)
    rejected = _quarantine(rows.where(too_long), "store_feed", "type_too_long",
                           RAW_STORES_COLUMNS).unionByName(
        _quarantine(fits.join(ambiguous, ["store_id", "loaded_at"], "left_semi"),
                    "store_feed", "ambiguous_key", RAW_STORES_COLUMNS))
    return IngestResult(accepted, rejected)


def ingest_sales(dept_sales: DataFrame, stored: Store = not_stored) -> IngestResult:
    """Typed raw sales rows.

    Rows with a NULL key part are rejected ('null_key').  Exact copies count
    once; a key with different rows in one delivery is rejected as
    'ambiguous_key'.  NULL amounts or flags, returns and non-Friday dates are
    kept as delivered.
    """
    key = ["store_id", "dept_id", "store_date"]
    null_key = F.col("store_id").isNull() | F.col("dept_id").isNull() | F.col("store_date").isNull()
    keyed = dept_sales.where(~null_key)
    agreed, ambiguous = _single_value(keyed, key + ["loaded_at"], ["weekly_sales", "isholiday"], stored)
    accepted = agreed.select(RAW_SALES_COLUMNS)
    rejected = _quarantine(dept_sales.where(null_key), "dept_sales", "null_key",
                           RAW_SALES_COLUMNS).unionByName(
        _quarantine(keyed.join(ambiguous, key + ["loaded_at"], "left_semi"),
                    "dept_sales", "ambiguous_key", RAW_SALES_COLUMNS))
    return IngestResult(accepted, rejected)


def _once(df: DataFrame, keep: list[str], exprs: list) -> DataFrame:
    """Add ``exprs`` computed exactly once per row.

    They are produced by a one-row generator, whose outputs the optimizer can
    neither inline into later expressions nor push filters beneath, so an
    expensive parse is not repeated for every column that refers to it.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*exprs))))


def parse_feature_lines(feature_lines: DataFrame) -> DataFrame:
    """Every data line split, cleaned and typed, with a rejection reason or NULL.

    Line 1 of each file (the header) and blank lines are skipped.  Reasons, the
    first that applies: 'field_count' (not 12 fields), 'null_key' (store or
    date NULL), 'bad_value' (a non-NULL field does not parse).
    """
    keep = ["file_name", "line_no", "loaded_at", "line"]
    text = strip_line_end(F.col("line"))
    body = feature_lines.where((F.col("line_no") != 1) & (F.trim(text) != ""))
    cleaned = _once(body, keep, [F.transform(split_fields(text), clean_field).alias("_f")])
    texts = [F.get(F.col("_f"), i) for i in range(len(FEATURE_FIELDS))]
    typed = []
    for (name, spark_type), text_i in zip(FEATURE_FIELDS, texts):
        if name in ("cpi", "unemployment"):
            typed.append(parse_whole_number(text_i).alias(name))
        else:
            typed.append(parse_field(text_i, spark_type).alias(name))
    bad = None
    for (name, spark_type), text_i in zip(FEATURE_FIELDS, texts):
        b = text_i.isNotNull() & F.col(name).isNull()
        bad = b if bad is None else bad | b
    parsed = _once(cleaned, keep + ["_f"], typed)
    names = [n for n, _ in FEATURE_FIELDS]
    reason = (F.when(F.size("_f") != len(FEATURE_FIELDS), F.lit("field_count"))
              .when(texts[0].isNull() | texts[1].isNull(), F.lit("null_key"))
              .when(bad, F.lit("bad_value")))
    return parsed.select(*keep, *names, reason.alias("reason"))


def ingest_features(feature_lines: DataFrame, stored: Store = not_stored) -> IngestResult:
    """Typed store-week feature rows from raw CSV lines, one per accepted line."""
    parsed = stored(parse_feature_lines(feature_lines))
    names = [n for n, _ in FEATURE_FIELDS]
    accepted = parsed.where(F.col("reason").isNull()).select("file_name", "line_no",
                                                             "loaded_at", *names)
    rejected = _quarantine(parsed.where(F.col("reason").isNotNull()), "feature_lines",
                           F.col("reason"), ["file_name", "line_no", "line"])
    return IngestResult(accepted, rejected)


def quarantine_summary(*rejected: DataFrame) -> DataFrame:
    """Rejected input rows counted per feed, delivery and reason."""
    out = rejected[0]
    for r in rejected[1:]:
        out = out.unionByName(r)
    return out.groupBy("feed", "loaded_at", "reason").agg(F.count(F.lit(1)).alias("n_rows"))
