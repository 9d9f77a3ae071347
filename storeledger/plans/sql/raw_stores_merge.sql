-- Reference result of raw_stores_merge (DuckDB); follows the shared steps in layers.sql.
SELECT * FROM merged_stores
