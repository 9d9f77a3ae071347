-- Reference result of dashboard_sales_by_store_holiday (DuckDB); follows the shared steps in layers.sql.
SELECT store_id,
       CAST(coalesce(sum(store_weekly_sales) FILTER (WHERE isholiday = 'Holiday'), 0) AS DOUBLE) AS holiday_sales,
       CAST(coalesce(sum(store_weekly_sales) FILTER (WHERE isholiday = 'Non-Holiday'), 0) AS DOUBLE) AS non_holiday_sales
FROM prepared_star WHERE store_id IS NOT NULL AND isholiday IS NOT NULL GROUP BY store_id
