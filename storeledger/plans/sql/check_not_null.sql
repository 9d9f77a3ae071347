-- Reference result of check_not_null (DuckDB); follows the shared steps in layers.sql.
SELECT 'date_dim' AS table_name, 'date_id' AS column_name, count(*) FILTER (WHERE date_id IS NULL) AS failures FROM date_dim
UNION ALL SELECT 'date_dim', 'store_date', count(*) FILTER (WHERE store_date IS NULL) FROM date_dim
UNION ALL SELECT 'store_dim', 'store_id', count(*) FILTER (WHERE store_id IS NULL) FROM store_dim
UNION ALL SELECT 'store_dim', 'dept_id', count(*) FILTER (WHERE dept_id IS NULL) FROM store_dim
UNION ALL SELECT 'fact', 'store_id', count(*) FILTER (WHERE store_id IS NULL) FROM fact
UNION ALL SELECT 'fact', 'dept_id', count(*) FILTER (WHERE dept_id IS NULL) FROM fact
UNION ALL SELECT 'fact', 'store_date', count(*) FILTER (WHERE store_date IS NULL) FROM fact
