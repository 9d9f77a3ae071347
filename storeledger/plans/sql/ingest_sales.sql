-- Reference result of ingest_sales (DuckDB); follows the shared steps in layers.sql.
SELECT store_id, dept_id, store_date, weekly_sales, isholiday, loaded_at FROM sales_ok
