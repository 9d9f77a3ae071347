-- Reference result of fact_history_changes (DuckDB); follows the shared steps in layers.sql.
, deliv AS (SELECT t FROM d_hist WHERE t > (SELECT min(t) FROM d_hist)),
open_before AS (
  SELECT d.t, h.* FROM deliv d JOIN fact_history h
    ON h.valid_from < d.t AND (h.valid_to IS NULL OR h.valid_to >= d.t)
),
src AS (SELECT s.* FROM src_asof s JOIN deliv d ON s.t = d.t)
SELECT coalesce(s.t, o.t) AS loaded_at, coalesce(s.store_id, o.store_id) AS store_id,
       coalesce(s.dept_id, o.dept_id) AS dept_id, coalesce(s.store_date, o.store_date) AS store_date,
       CASE WHEN o.store_id IS NULL THEN 'new' WHEN s.store_id IS NULL THEN 'missing'
            WHEN s.store_weekly_sales IS DISTINCT FROM o.store_weekly_sales OR s.fuel_price IS DISTINCT FROM o.fuel_price
              OR s.store_temperature IS DISTINCT FROM o.store_temperature OR s.unemployment IS DISTINCT FROM o.unemployment
              OR s.cpi IS DISTINCT FROM o.cpi OR s.markdown1 IS DISTINCT FROM o.markdown1
              OR s.markdown2 IS DISTINCT FROM o.markdown2 OR s.markdown3 IS DISTINCT FROM o.markdown3
              OR s.markdown4 IS DISTINCT FROM o.markdown4 OR s.markdown5 IS DISTINCT FROM o.markdown5
            THEN 'changed' ELSE 'unchanged' END AS status
FROM src s FULL OUTER JOIN open_before o
  ON s.t = o.t AND s.store_id = o.store_id AND s.dept_id = o.dept_id AND s.store_date = o.store_date
