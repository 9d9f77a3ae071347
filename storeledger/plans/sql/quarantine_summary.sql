-- Reference result of quarantine_summary (DuckDB); follows the shared steps in layers.sql.
, rejected AS (
  SELECT 'store_feed' AS feed, loaded_at, 'type_too_long' AS reason FROM st_rows WHERE length(store_type) > 10
  UNION ALL SELECT 'store_feed', f.loaded_at, 'ambiguous_key' FROM st_fit f JOIN st_amb a USING (store_id, loaded_at)
  UNION ALL SELECT 'dept_sales', loaded_at, 'null_key' FROM ds
            WHERE store_id IS NULL OR dept_id IS NULL OR store_date IS NULL
  UNION ALL SELECT 'dept_sales', k.loaded_at, 'ambiguous_key' FROM sa_keyed k
            JOIN sa_amb a USING (store_id, dept_id, store_date, loaded_at)
  UNION ALL SELECT 'feature_lines', loaded_at, reason FROM fl_judged WHERE reason IS NOT NULL
)
SELECT feed, loaded_at, reason, count(*) AS n_rows FROM rejected GROUP BY feed, loaded_at, reason
