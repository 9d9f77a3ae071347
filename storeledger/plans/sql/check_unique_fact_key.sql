-- Reference result of check_unique_fact_key (DuckDB); follows the shared steps in layers.sql.
SELECT store_id, dept_id, store_date, count(*) AS n_rows FROM fact
GROUP BY store_id, dept_id, store_date HAVING count(*) > 1
