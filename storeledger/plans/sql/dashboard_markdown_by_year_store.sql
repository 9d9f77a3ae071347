-- Reference result of dashboard_markdown_by_year_store (DuckDB); follows the shared steps in layers.sql.
SELECT year, store_id, CAST(coalesce(sum((coalesce(markdown1, 0) + coalesce(markdown2, 0) + coalesce(markdown3, 0) + coalesce(markdown4, 0) + coalesce(markdown5, 0))), 0) AS DOUBLE) AS total_markdown
FROM prepared_star WHERE year IS NOT NULL AND store_id IS NOT NULL GROUP BY year, store_id
