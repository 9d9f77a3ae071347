-- Reference result of dashboard_fuel_price_by_year (DuckDB); follows the shared steps in layers.sql.
SELECT year, CASE WHEN count(fuel_price) > 0 THEN CAST(sum(fuel_price) AS DOUBLE) / count(fuel_price) END AS avg_fuel_price
FROM prepared_star WHERE year IS NOT NULL GROUP BY year
