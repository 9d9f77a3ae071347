-- Reference result of fact_source (DuckDB); follows the shared steps in layers.sql.
SELECT store_date, store_id, dept_id, store_weekly_sales, fuel_price, store_temperature, unemployment, cpi, markdown1, markdown2, markdown3, markdown4, markdown5, t AS insert_date, t AS update_date
FROM src_asof WHERE t = (SELECT max(t) FROM d_hist)
