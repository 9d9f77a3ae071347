-- Reference result of large_stores (DuckDB); follows the shared steps in layers.sql.
SELECT * FROM large_stores
