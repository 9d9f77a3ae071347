-- Reference result of reports_run (DuckDB): row counts of the ten gold reports.
, sales_distribution_by_type_vals AS (
  SELECT *, CAST(store_weekly_sales AS DOUBLE) AS v FROM report_input
  WHERE store_type IS NOT NULL AND store_weekly_sales IS NOT NULL
),
sales_distribution_by_type_stats AS (
  SELECT store_type, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM sales_distribution_by_type_vals GROUP BY store_type
),
sales_distribution_by_type_fences AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM sales_distribution_by_type_stats)
SELECT 'sales_by_store_holiday' AS table_name, count(*) AS row_count FROM (
SELECT store_id,
       CAST(coalesce(sum(store_weekly_sales) FILTER (WHERE isholiday = 'Holiday'), 0) AS DOUBLE) AS holiday_sales,
       CAST(coalesce(sum(store_weekly_sales) FILTER (WHERE isholiday = 'Non-Holiday'), 0) AS DOUBLE) AS non_holiday_sales
FROM report_input WHERE store_id IS NOT NULL AND isholiday IS NOT NULL GROUP BY store_id
)
UNION ALL
SELECT 'sales_by_temperature_year' AS table_name, count(*) AS row_count FROM (
SELECT year, store_temperature, store_weekly_sales FROM report_input
WHERE year IS NOT NULL AND store_temperature IS NOT NULL AND store_weekly_sales IS NOT NULL
)
UNION ALL
SELECT 'sales_by_store_size' AS table_name, count(*) AS row_count FROM (
SELECT store_size, CASE WHEN count(store_weekly_sales) > 0 THEN CAST(sum(store_weekly_sales) AS DOUBLE) / count(store_weekly_sales) END AS avg_sales
FROM report_input WHERE store_size IS NOT NULL GROUP BY store_size
)
UNION ALL
SELECT 'sales_by_type_month' AS table_name, count(*) AS row_count FROM (
SELECT store_type, month, CAST(coalesce(sum(store_weekly_sales), 0) AS DOUBLE) AS total_sales
FROM report_input WHERE store_type IS NOT NULL AND month IS NOT NULL GROUP BY store_type, month
)
UNION ALL
SELECT 'markdown_by_year_store' AS table_name, count(*) AS row_count FROM (
SELECT year, store_id, CAST(coalesce(sum((coalesce(markdown1, 0) + coalesce(markdown2, 0) + coalesce(markdown3, 0) + coalesce(markdown4, 0) + coalesce(markdown5, 0))), 0) AS DOUBLE) AS total_markdown
FROM report_input WHERE year IS NOT NULL AND store_id IS NOT NULL GROUP BY year, store_id
)
UNION ALL
SELECT 'sales_distribution_by_type' AS table_name, count(*) AS row_count FROM (
SELECT f.store_type, CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3,
       least(min(v.v) FILTER (WHERE v.v >= f.lf), f.q1) AS whisker_low,
       greatest(max(v.v) FILTER (WHERE v.v <= f.uf), f.q3) AS whisker_high,
       count(*) FILTER (WHERE v.v < f.lf OR v.v > f.uf) AS n_outliers
FROM sales_distribution_by_type_fences f JOIN sales_distribution_by_type_vals v ON v.store_type = f.store_type
GROUP BY f.store_type, f.n, f.q1, f.median, f.q3
)
UNION ALL
SELECT 'fuel_price_by_year' AS table_name, count(*) AS row_count FROM (
SELECT year, CASE WHEN count(fuel_price) > 0 THEN CAST(sum(fuel_price) AS DOUBLE) / count(fuel_price) END AS avg_fuel_price
FROM report_input WHERE year IS NOT NULL GROUP BY year
)
UNION ALL
SELECT 'sales_over_time' AS table_name, count(*) AS row_count FROM (
SELECT store_date, CAST(coalesce(sum(store_weekly_sales), 0) AS DOUBLE) AS total_sales
FROM report_input WHERE store_date IS NOT NULL GROUP BY store_date
)
UNION ALL
SELECT 'sales_by_cpi' AS table_name, count(*) AS row_count FROM (
SELECT cpi, CASE WHEN count(store_weekly_sales) > 0 THEN CAST(sum(store_weekly_sales) AS DOUBLE) / count(store_weekly_sales) END AS avg_sales
FROM report_input WHERE cpi IS NOT NULL GROUP BY cpi
)
UNION ALL
SELECT 'top_departments' AS table_name, count(*) AS row_count FROM (
SELECT dept_id, total_sales FROM (
  SELECT dept_id, CAST(coalesce(sum(store_weekly_sales), 0) AS DOUBLE) AS total_sales FROM report_input
  WHERE dept_id IS NOT NULL GROUP BY dept_id
) ORDER BY total_sales DESC, dept_id LIMIT 20
)
