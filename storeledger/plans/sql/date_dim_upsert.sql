-- Reference result of date_dim_upsert (DuckDB); follows the shared steps in layers.sql.
, sig AS (
  SELECT t, date_id, string_agg(coalesce(isholiday, '~'), ',' ORDER BY coalesce(isholiday, '~')) AS s
  FROM dd_src GROUP BY t, date_id
),
chg AS (
  SELECT *, lag(s) OVER (PARTITION BY date_id ORDER BY t) AS ps, min(t) OVER (PARTITION BY date_id) AS t0 FROM sig
),
upd AS (
  SELECT date_id, min(t0) AS insert_date, max(CASE WHEN ps IS NULL OR ps <> s THEN t END) AS update_date
  FROM chg GROUP BY date_id
)
SELECT d.date_id, d.store_date, d.isholiday, u.insert_date, u.update_date
FROM dd_src d JOIN upd u USING (date_id) WHERE d.t = (SELECT max(t) FROM d_sales)
