-- Reference result of fact_current (DuckDB); follows the shared steps in layers.sql.
SELECT * FROM fact
