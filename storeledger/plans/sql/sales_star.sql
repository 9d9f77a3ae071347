-- Reference result of sales_star (DuckDB); follows the shared steps in layers.sql.
SELECT * FROM star
