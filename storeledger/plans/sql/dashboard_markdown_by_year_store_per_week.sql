-- Reference result of dashboard_markdown_by_year_store_per_week (DuckDB); follows the shared steps in layers.sql.
, sw AS (
  SELECT store_id, store_date, any_value(year) AS year, any_value((coalesce(markdown1, 0) + coalesce(markdown2, 0) + coalesce(markdown3, 0) + coalesce(markdown4, 0) + coalesce(markdown5, 0))) AS md
  FROM prepared_star WHERE year IS NOT NULL AND store_id IS NOT NULL GROUP BY store_id, store_date
)
SELECT year, store_id, CAST(coalesce(sum(md), 0) AS DOUBLE) AS total_markdown FROM sw GROUP BY year, store_id
