-- Reference result of sales_revisions_by_delivery (DuckDB); follows the shared steps in layers.sql.
, counted AS (
  SELECT d.t, h.store_date, sum(coalesce(h.store_weekly_sales, 0)) AS total,
         sum(CASE WHEN h.valid_from = d.t AND h.first THEN coalesce(h.store_weekly_sales, 0) ELSE 0 END) AS added
  FROM d_hist d JOIN (SELECT *, valid_from = min(valid_from) OVER (PARTITION BY store_id, dept_id, store_date) AS first
                      FROM fact_history) h
    ON h.valid_from <= d.t AND (h.valid_to IS NULL OR h.valid_to > d.t)
  GROUP BY ALL)
SELECT t AS loaded_at, store_date, total AS total_sales, added AS added_sales,
       total - added - coalesce(lag(total) OVER (PARTITION BY store_date ORDER BY t), 0) AS restated_sales,
       arg_max(total, t) OVER (PARTITION BY store_date) AS final_sales
FROM counted
