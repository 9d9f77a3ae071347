-- Reference result of fact_as_of (DuckDB); follows the shared steps in layers.sql.
SELECT store_id, dept_id, store_date, store_weekly_sales, fuel_price, store_temperature, unemployment, cpi, markdown1, markdown2, markdown3, markdown4, markdown5, insert_date, update_date, valid_from AS vrsn_start_date, valid_to AS vrsn_end_date
FROM fact_history
WHERE valid_from <= TIMESTAMP '2023-12-20 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2023-12-20 00:00:00')
