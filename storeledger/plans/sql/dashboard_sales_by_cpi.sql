-- Reference result of dashboard_sales_by_cpi (DuckDB); follows the shared steps in layers.sql.
SELECT cpi, CASE WHEN count(store_weekly_sales) > 0 THEN CAST(sum(store_weekly_sales) AS DOUBLE) / count(store_weekly_sales) END AS avg_sales
FROM prepared_star WHERE cpi IS NOT NULL GROUP BY cpi
