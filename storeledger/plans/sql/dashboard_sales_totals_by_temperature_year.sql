-- Reference result of dashboard_sales_totals_by_temperature_year (DuckDB); follows the shared steps in layers.sql.
SELECT year, store_temperature, CAST(coalesce(sum(store_weekly_sales), 0) AS DOUBLE) AS total_sales
FROM prepared_star WHERE year IS NOT NULL AND store_temperature IS NOT NULL GROUP BY year, store_temperature
