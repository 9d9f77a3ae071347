-- Reference result of report_sales_over_time (DuckDB); follows the shared steps in layers.sql.
SELECT store_date, CAST(coalesce(sum(store_weekly_sales), 0) AS DOUBLE) AS total_sales
FROM report_input WHERE store_date IS NOT NULL GROUP BY store_date
