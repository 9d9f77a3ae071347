-- Reference result of check_orphans (DuckDB); follows the shared steps in layers.sql.
SELECT f.store_id, f.dept_id, f.store_date, 'store_dim' AS missing_parent FROM fact f
WHERE f.store_id IS NOT NULL AND f.dept_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM store_dim s WHERE s.store_id = f.store_id AND s.dept_id = f.dept_id)
UNION ALL
SELECT f.store_id, f.dept_id, f.store_date, 'date_dim' FROM fact f
WHERE f.store_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.store_date = f.store_date)
