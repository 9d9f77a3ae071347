-- Reference result of date_dim_incremental (DuckDB); follows the shared steps in layers.sql.
SELECT * FROM date_dim
