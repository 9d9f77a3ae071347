-- Reference result of date_dim_build (DuckDB); follows the shared steps in layers.sql.
SELECT date_id, store_date, isholiday, t AS insert_date, t AS update_date
FROM dd_src WHERE t = (SELECT min(t) FROM d_sales)
