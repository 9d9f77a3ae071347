-- Reference result of store_dim_upsert (DuckDB); follows the shared steps in layers.sql.
, chg AS (
  SELECT *, lag(store_type) OVER w AS pt, lag(store_size) OVER w AS ps, lag(t) OVER w AS p_t,
         min(t) OVER (PARTITION BY store_id, dept_id) AS t0
  FROM sd_src WINDOW w AS (PARTITION BY store_id, dept_id ORDER BY t)
),
upd AS (
  SELECT store_id, dept_id, min(t0) AS insert_date,
         max(CASE WHEN p_t IS NULL OR pt IS DISTINCT FROM store_type OR ps IS DISTINCT FROM store_size THEN t END) AS update_date
  FROM chg GROUP BY store_id, dept_id
)
SELECT s.store_id, s.dept_id, s.store_type, s.store_size, u.insert_date, u.update_date
FROM sd_src s JOIN upd u USING (store_id, dept_id) WHERE s.t = (SELECT max(t) FROM d_store)
