-- Reference result of check_results_by_delivery (DuckDB); follows the shared steps in layers.sql.
, deliv AS (
  SELECT DISTINCT t FROM (SELECT loaded_at AS t FROM sf UNION ALL SELECT loaded_at FROM ds UNION ALL SELECT loaded_at FROM fl)
),
fact_t AS (
  SELECT d.t, h.* FROM deliv d JOIN fact_history h ON h.valid_from <= d.t AND (h.valid_to IS NULL OR h.valid_to > d.t)
),
dates_t AS (SELECT d.t, x.* FROM deliv d JOIN date_dim x ON x.insert_date <= d.t),
stores_t AS (SELECT d.t, x.* FROM deliv d JOIN store_dim x ON x.insert_date <= d.t),
failed AS (
  SELECT t, 'date_dim' AS table_name, 'date_id' AS column_name, 'not_null' AS check_name FROM dates_t WHERE date_id IS NULL
  UNION ALL SELECT t, 'date_dim', 'store_date', 'not_null' FROM dates_t WHERE store_date IS NULL
  UNION ALL SELECT t, 'store_dim', 'store_id', 'not_null' FROM stores_t WHERE store_id IS NULL
  UNION ALL SELECT t, 'store_dim', 'dept_id', 'not_null' FROM stores_t WHERE dept_id IS NULL
  UNION ALL SELECT t, 'fact', 'store_id', 'not_null' FROM fact_t WHERE store_id IS NULL
  UNION ALL SELECT t, 'fact', 'dept_id', 'not_null' FROM fact_t WHERE dept_id IS NULL
  UNION ALL SELECT t, 'fact', 'store_date', 'not_null' FROM fact_t WHERE store_date IS NULL
  UNION ALL (SELECT t, 'date_dim', 'date_id', 'unique' FROM dates_t WHERE date_id IS NOT NULL GROUP BY t, date_id HAVING count(*) > 1)
  UNION ALL (SELECT t, 'fact', 'store_id,dept_id,store_date', 'unique' FROM fact_t GROUP BY t, store_id, dept_id, store_date HAVING count(*) > 1)
  UNION ALL SELECT t, 'fact', 'store_id,dept_id', 'relationships' FROM fact_t f
  WHERE NOT EXISTS (SELECT 1 FROM stores_t s WHERE s.t = f.t AND s.store_id = f.store_id AND s.dept_id = f.dept_id)
  UNION ALL SELECT t, 'fact', 'store_date', 'relationships' FROM fact_t f
  WHERE NOT EXISTS (SELECT 1 FROM dates_t s WHERE s.t = f.t AND s.store_date = f.store_date)
  UNION ALL SELECT t, 'store_dim', 'store_type', 'accepted_values' FROM stores_t WHERE store_type NOT IN ('A', 'B', 'C')
),
checks AS (
  SELECT * FROM (VALUES ('date_dim', 'date_id', 'not_null'), ('date_dim', 'store_date', 'not_null'),
    ('store_dim', 'store_id', 'not_null'), ('store_dim', 'dept_id', 'not_null'), ('fact', 'store_id', 'not_null'),
    ('fact', 'dept_id', 'not_null'), ('fact', 'store_date', 'not_null'), ('date_dim', 'date_id', 'unique'),
    ('fact', 'store_id,dept_id,store_date', 'unique'), ('fact', 'store_id,dept_id', 'relationships'),
    ('fact', 'store_date', 'relationships'), ('store_dim', 'store_type', 'accepted_values')) c(table_name, column_name, check_name)
),
counted AS (
  SELECT d.t, c.*, (SELECT count(*) FROM failed f WHERE f.t = d.t AND f.table_name = c.table_name
                    AND f.column_name = c.column_name AND f.check_name = c.check_name) AS failures
  FROM deliv d CROSS JOIN checks c
)
SELECT t AS run_at, table_name, column_name, check_name, failures,
       lag(failures) OVER (PARTITION BY table_name, column_name, check_name ORDER BY t) AS previous_failures
FROM counted
