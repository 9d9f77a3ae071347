-- Reference result of history_restated_sales (DuckDB); follows the shared steps in layers.sql.
, nxt AS (
  SELECT *, lead(valid_from) OVER w AS nf, lead(store_weekly_sales) OVER w AS ns
  FROM fact_history WINDOW w AS (PARTITION BY store_id, dept_id, store_date ORDER BY valid_from)
)
SELECT store_id, dept_id, store_date, valid_to AS changed_at, store_weekly_sales AS old_sales, ns AS new_sales
FROM nxt WHERE nf IS NOT NULL AND nf = valid_to AND store_weekly_sales IS DISTINCT FROM ns
