-- Reference result of store_week_feature_gaps (DuckDB); follows the shared steps in layers.sql.
SELECT s.t AS loaded_at, s.store_id, s.store_date, count(*) AS n_depts, coalesce(sum(s.weekly_sales), 0) AS total_sales,
       (SELECT min(v.loaded_at) FROM feature_versions v WHERE v.store_id = s.store_id AND v.store_date = s.store_date) AS filled_at
FROM sales_asof s JOIN d_hist d ON d.t = s.t
WHERE NOT EXISTS (SELECT 1 FROM features_asof f WHERE f.t = s.t AND f.store_id = s.store_id AND f.store_date = s.store_date)
GROUP BY s.t, s.store_id, s.store_date
