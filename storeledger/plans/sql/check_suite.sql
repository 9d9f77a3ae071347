-- Reference result of check_suite (DuckDB); follows the shared steps in layers.sql.
, orph AS (SELECT f.store_id, f.dept_id, f.store_date, 'store_dim' AS missing_parent FROM fact f
WHERE f.store_id IS NOT NULL AND f.dept_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM store_dim s WHERE s.store_id = f.store_id AND s.dept_id = f.dept_id)
UNION ALL
SELECT f.store_id, f.dept_id, f.store_date, 'date_dim' FROM fact f
WHERE f.store_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.store_date = f.store_date))
SELECT 'date_dim' AS table_name, 'date_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE date_id IS NULL) AS failures FROM date_dim
UNION ALL SELECT 'date_dim', 'store_date', 'not_null', count(*) FILTER (WHERE store_date IS NULL) FROM date_dim
UNION ALL SELECT 'store_dim', 'store_id', 'not_null', count(*) FILTER (WHERE store_id IS NULL) FROM store_dim
UNION ALL SELECT 'store_dim', 'dept_id', 'not_null', count(*) FILTER (WHERE dept_id IS NULL) FROM store_dim
UNION ALL SELECT 'fact', 'store_id', 'not_null', count(*) FILTER (WHERE store_id IS NULL) FROM fact
UNION ALL SELECT 'fact', 'dept_id', 'not_null', count(*) FILTER (WHERE dept_id IS NULL) FROM fact
UNION ALL SELECT 'fact', 'store_date', 'not_null', count(*) FILTER (WHERE store_date IS NULL) FROM fact
UNION ALL SELECT 'date_dim', 'date_id', 'unique', count(*) FROM (SELECT date_id FROM date_dim WHERE date_id IS NOT NULL GROUP BY date_id HAVING count(*) > 1)
UNION ALL SELECT 'fact', 'store_id,dept_id,store_date', 'unique', count(*) FROM (SELECT 1 FROM fact GROUP BY store_id, dept_id, store_date HAVING count(*) > 1)
UNION ALL SELECT 'fact', 'store_id,dept_id', 'relationships', count(*) FROM orph WHERE missing_parent = 'store_dim'
UNION ALL SELECT 'fact', 'store_date', 'relationships', count(*) FROM orph WHERE missing_parent = 'date_dim'
UNION ALL SELECT 'store_dim', 'store_type', 'accepted_values', count(*) FROM store_dim WHERE store_type IS NOT NULL AND store_type NOT IN ('A', 'B', 'C')
