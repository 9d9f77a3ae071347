-- Reference result of store_dim_build (DuckDB); follows the shared steps in layers.sql.
SELECT store_id, dept_id, store_type, store_size, t AS insert_date, t AS update_date
FROM sd_src WHERE t = (SELECT min(t) FROM d_store)
