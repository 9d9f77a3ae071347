-- Reference result of dashboard_sales_outliers_by_type (DuckDB); follows the shared steps in layers.sql.
, vals AS (
  SELECT *, CAST(store_weekly_sales AS DOUBLE) AS v FROM prepared_star
  WHERE store_type IS NOT NULL AND store_weekly_sales IS NOT NULL
),
stats AS (
  SELECT store_type, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM vals GROUP BY store_type
),
fences AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM stats)
SELECT v.store_type, v.store_id, v.dept_id, v.store_date, v.isholiday, v.store_weekly_sales
FROM vals v JOIN fences f ON v.store_type = f.store_type WHERE v.v < f.lf OR v.v > f.uf
