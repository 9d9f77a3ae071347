-- Reference result of fact_history_initial (DuckDB); follows the shared steps in layers.sql.
SELECT store_date, store_id, dept_id, store_weekly_sales, fuel_price, store_temperature, unemployment, cpi, markdown1, markdown2, markdown3, markdown4, markdown5, t AS insert_date, t AS update_date, t AS valid_from,
       CAST(NULL AS TIMESTAMP) AS valid_to
FROM src_asof WHERE t = (SELECT min(t) FROM d_hist)
