-- Reference result of report_top_departments (DuckDB); follows the shared steps in layers.sql.
SELECT dept_id, total_sales FROM (
  SELECT dept_id, CAST(coalesce(sum(store_weekly_sales), 0) AS DOUBLE) AS total_sales FROM report_input
  WHERE dept_id IS NOT NULL GROUP BY dept_id
) ORDER BY total_sales DESC, dept_id LIMIT 20
