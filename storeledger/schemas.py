"""Column names, types and fixed values shared by every layer.

Types follow the warehouse model: ids and whole-number indexes are BIGINT,
money is DECIMAL(10,2) or DECIMAL(15,2), fuel price DECIMAL(10,3), and the
holiday flag is BOOLEAN in raw tables and lower-case text in the date
dimension.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Feeds as they land: store list, weekly department sales, raw feature CSV lines.
STORE_FEED = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("store_type", T.StringType()),
    T.StructField("store_size", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SALES_FEED = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("dept_id", T.LongType()),
    T.StructField("store_date", T.DateType()),
    T.StructField("weekly_sales", T.DecimalType(10, 2)),
    T.StructField("isholiday", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampType()),
])

FEATURE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# Positional layout of a feature CSV line: (output column, Spark type).
# The header names in the files are informational only.
FEATURE_FIELDS = [
    ("store_id", "bigint"),
    ("store_date", "date"),
    ("temperature", "decimal(10,2)"),
    ("fuel_price", "decimal(10,3)"),
    ("markdown1", "decimal(15,2)"),
    ("markdown2", "decimal(10,2)"),
    ("markdown3", "decimal(15,2)"),
    ("markdown4", "decimal(15,2)"),
    ("markdown5", "decimal(15,2)"),
    ("cpi", "bigint"),
    ("unemployment", "bigint"),
    ("isholiday", "boolean"),
]

# Text values read as NULL in delivered CSV fields (case-sensitive).
NULL_TOKENS = ["NA", "NULL", "null", ""]

# Longest store type text the raw store table accepts.
STORE_TYPE_MAX_LEN = 10

# Store types the store dimension accepts.
ACCEPTED_STORE_TYPES = ["A", "B", "C"]

# Minimum floor area (square feet, inclusive) of a "large" store in gold.
LARGE_STORE_MIN_SIZE = 150000

SALES_KEY = ["store_id", "dept_id", "store_date"]
STORE_WEEK_KEY = ["store_id", "store_date"]
STORE_DEPT_KEY = ["store_id", "dept_id"]

MARKDOWNS = ["markdown1", "markdown2", "markdown3", "markdown4", "markdown5"]

# Store-week measures carried by the raw feature table.
FEATURE_MEASURES = ["temperature", "fuel_price"] + MARKDOWNS + ["cpi", "unemployment"]

# The nine store-week features as named in the fact.
FACT_FEATURES = ["fuel_price", "store_temperature", "unemployment", "cpi"] + MARKDOWNS

# The ten measures compared by the type-2 history.
FACT_MEASURES = ["store_weekly_sales"] + FACT_FEATURES

FACT_SOURCE_COLUMNS = ["store_date", "store_id", "dept_id"] + FACT_MEASURES + [
    "insert_date", "update_date"]

HISTORY_COLUMNS = FACT_SOURCE_COLUMNS + ["valid_from", "valid_to"]

FACT_COLUMNS = ["store_id", "dept_id", "store_date"] + FACT_MEASURES + [
    "insert_date", "update_date", "vrsn_start_date", "vrsn_end_date"]

GOLD_COLUMNS = ["store_id", "dept_id", "store_weekly_sales", "store_date"] + FACT_FEATURES + [
    "store_type", "store_size", "isholiday"]

DATE_DIM_COLUMNS = ["date_id", "store_date", "isholiday", "insert_date", "update_date"]

STORE_DIM_COLUMNS = ["store_id", "dept_id", "store_type", "store_size", "insert_date",
                     "update_date"]

RAW_STORES_COLUMNS = ["store_id", "store_type", "store_size", "loaded_at"]
RAW_SALES_COLUMNS = ["store_id", "dept_id", "store_date", "weekly_sales", "isholiday",
                     "loaded_at"]
RAW_FEATURES_COLUMNS = ["store_id", "store_date"] + FEATURE_MEASURES + ["isholiday",
                                                                       "loaded_at"]

# Labels that reports give the holiday flag.
HOLIDAY_LABEL = "Holiday"
NON_HOLIDAY_LABEL = "Non-Holiday"
