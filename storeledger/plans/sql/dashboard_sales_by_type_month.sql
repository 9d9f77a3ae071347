-- Reference result of dashboard_sales_by_type_month (DuckDB); follows the shared steps in layers.sql.
SELECT store_type, month, CAST(coalesce(sum(store_weekly_sales), 0) AS DOUBLE) AS total_sales
FROM prepared_star WHERE store_type IS NOT NULL AND month IS NOT NULL GROUP BY store_type, month
