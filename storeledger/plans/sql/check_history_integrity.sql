-- Reference result of check_history_integrity (DuckDB); follows the shared steps in layers.sql.
, oc AS (
  SELECT store_id, dept_id, store_date, 'open_count' AS problem FROM fact_history
  GROUP BY store_id, dept_id, store_date HAVING count(*) FILTER (WHERE valid_to IS NULL) <> 1
),
seq AS (
  SELECT *, lead(valid_from) OVER w AS nf, lag(valid_from) OVER w AS pf
  FROM fact_history WINDOW w AS (PARTITION BY store_id, dept_id, store_date ORDER BY valid_from)
)
SELECT * FROM oc
UNION ALL
SELECT DISTINCT store_id, dept_id, store_date, 'gap_or_overlap' FROM seq
WHERE (nf IS NOT NULL AND (valid_to IS NULL OR valid_to <> nf)) OR pf = valid_from
