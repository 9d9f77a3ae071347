-- Reference result of check_unique_date_id (DuckDB); follows the shared steps in layers.sql.
SELECT date_id, count(*) AS n_rows FROM date_dim WHERE date_id IS NOT NULL
GROUP BY date_id HAVING count(*) > 1
