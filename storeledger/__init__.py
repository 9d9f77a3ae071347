"""storeledger: retail sales analytics on Spark.

Loads weekly store, sales and store-week feature deliveries, keeps them as
merged raw tables, models them as a star schema (date and store dimensions, a
type-2 versioned fact history and the current fact), checks data quality and
computes report and dashboard tables.  Every operator is a function from
DataFrames to a DataFrame built from native Spark operations.
"""

__version__ = "0.1.0"
