"""Parse one delivered CSV line into typed fields with built-in expressions.

A line splits on commas; a field may be wrapped in double quotes, inside which
commas are literal and a doubled quote stands for one quote.  Fields are
trimmed of spaces and the null tokens become NULL.  The whole parse is a chain
of regular-expression and cast expressions evaluated by the JVM, so a feature
file of any size is parsed in parallel without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeledger.schemas import NULL_TOKENS

# One CSV field per match, each introduced by a comma (the line is given a
# leading comma first, so no match is empty): a quoted field, taken only when
# it ends the field, or any run of non-comma characters.
FIELD_PATTERN = r',(\s*"(?:[^"]|"")*"\s*(?=,|\z)|[^,]*)'

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_line_end(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Array of raw field texts of a CSV line (quotes still in place)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def clean_field(raw: Column) -> Column:
    """Trim, unquote and map null tokens to NULL."""
    t = F.trim(raw)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    inner = F.trim(F.replace(F.substring(t, F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"')))
    value = F.when(quoted, inner).otherwise(t)
    return F.when(~value.isin(NULL_TOKENS), value)


def parse_field(text: Column, spark_type: str) -> Column:
    """Typed value of a cleaned field text; NULL when the text does not parse.

    Integers accept only digits; whole-number indexes (``bigint`` targets of a
    decimal text) are handled by :func:`parse_whole_number`.  Decimals round
    half away from zero to the column's scale and are NULL on overflow.
    """
    if spark_type == "bigint":
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    if spark_type == "date":
        return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))
    if spark_type == "boolean":
        low = F.lower(text)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if spark_type.startswith("decimal"):
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(spark_type))
    raise ValueError(f"unsupported field type {spark_type}")


def parse_whole_number(text: Column) -> Column:
    """Any decimal number rounded half away from zero to a BIGINT."""
    return F.when(text.rlike(DECIMAL_PATTERN),
                  text.try_cast("decimal(38,0)").try_cast("bigint"))
