-- Reference result of report_sales_by_temperature_year (DuckDB); follows the shared steps in layers.sql.
SELECT year, store_temperature, store_weekly_sales FROM report_input
WHERE year IS NOT NULL AND store_temperature IS NOT NULL AND store_weekly_sales IS NOT NULL
