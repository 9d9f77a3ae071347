-- Reference result of store_dim_incremental (DuckDB); follows the shared steps in layers.sql.
SELECT * FROM store_dim
