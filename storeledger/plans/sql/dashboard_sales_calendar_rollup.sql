-- Reference result of dashboard_sales_calendar_rollup (DuckDB); follows the shared steps in layers.sql.
SELECT CASE grouping(year, month, store_date) WHEN 0 THEN 'date' WHEN 1 THEN 'month'
            WHEN 3 THEN 'year' ELSE 'total' END AS level,
       year, month, store_date, CAST(coalesce(sum(store_weekly_sales), 0) AS DOUBLE) AS total_sales
FROM prepared_star GROUP BY ROLLUP (year, month, store_date)
