-- Reference result of check_sales_without_features (DuckDB); follows the shared steps in layers.sql.
SELECT s.store_id, s.dept_id, s.store_date, s.weekly_sales FROM merged_sales s
WHERE NOT EXISTS (SELECT 1 FROM merged_features f WHERE f.store_id = s.store_id AND f.store_date = s.store_date)
