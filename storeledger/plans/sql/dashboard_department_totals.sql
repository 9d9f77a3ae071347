-- Reference result of dashboard_department_totals (DuckDB); follows the shared steps in layers.sql.
SELECT dept_id, CAST(coalesce(sum(store_weekly_sales), 0) AS DOUBLE) AS total_sales
FROM prepared_star GROUP BY dept_id
