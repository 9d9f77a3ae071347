-- Reference result of dashboard_fuel_price_by_year_per_week (DuckDB); follows the shared steps in layers.sql.
, sw AS (
  SELECT store_id, store_date, any_value(year) AS year, any_value(fuel_price) AS fuel_price
  FROM prepared_star WHERE year IS NOT NULL GROUP BY store_id, store_date
)
SELECT year, CASE WHEN count(fuel_price) > 0 THEN CAST(sum(fuel_price) AS DOUBLE) / count(fuel_price) END AS avg_fuel_price FROM sw GROUP BY year
