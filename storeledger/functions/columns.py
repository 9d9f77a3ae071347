"""Column expressions used inside the table operators.

All are built-in Spark expressions, so they run inside whole-stage code
generation; none of them is a Python UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeledger.schemas import HOLIDAY_LABEL, NON_HOLIDAY_LABEL


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def any_differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, comparing NULL equal to NULL."""
    return reduce(lambda a, b: a | b, [~l.eqNullSafe(r) for l, r in zip(left, right)])


def exact_sum(c: str | Column) -> Column:
    """Exact decimal sum of non-NULL values as double; 0 when there are none."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast("double")


def exact_mean(c: str | Column) -> Column:
    """Exact decimal sum of non-NULL values divided by their count, as double.

    NULL when the group has no non-NULL value.
    """
    return F.try_divide(F.sum(col(c)).cast("double"), F.count(col(c)).cast("double"))


def holiday_text(flag: str | Column) -> Column:
    """The boolean holiday flag as lower-case text ('true' / 'false' / NULL)."""
    return F.lower(col(flag).cast("string"))


def holiday_label(text: str | Column) -> Column:
    """'Holiday' for TRUE, 'Non-Holiday' for FALSE (any case), otherwise NULL."""
    up = F.upper(col(text))
    return F.when(up == "TRUE", F.lit(HOLIDAY_LABEL)).when(up == "FALSE", F.lit(NON_HOLIDAY_LABEL))


def date_key(d: str | Column) -> Column:
    """A date as the whole number yyyyMMdd (2021-01-08 gives 20210108)."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def total_markdown() -> Column:
    """markdown1 + ... + markdown5 with NULL read as 0 (exact decimal)."""
    parts = [F.coalesce(F.col(f"markdown{i}"), F.lit(0)) for i in range(1, 6)]
    return reduce(lambda a, b: a + b, parts)


def ts_value(value) -> Column:
    """A timestamp literal from epoch microseconds (int), text in the session
    time zone, a datetime, or an existing column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, int):
        return F.timestamp_micros(F.lit(value))
    return F.lit(value).cast("timestamp")
