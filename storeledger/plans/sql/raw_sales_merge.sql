-- Reference result of raw_sales_merge (DuckDB); follows the shared steps in layers.sql.
SELECT * FROM merged_sales
