-- Reference result of dashboard_sales_by_store_size (DuckDB); follows the shared steps in layers.sql.
SELECT store_size, CASE WHEN count(store_weekly_sales) > 0 THEN CAST(sum(store_weekly_sales) AS DOUBLE) / count(store_weekly_sales) END AS avg_sales
FROM prepared_star WHERE store_size IS NOT NULL GROUP BY store_size
