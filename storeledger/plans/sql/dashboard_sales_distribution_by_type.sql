-- Reference result of dashboard_sales_distribution_by_type (DuckDB); follows the shared steps in layers.sql.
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
SELECT f.store_type, CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3,
       least(min(v.v) FILTER (WHERE v.v >= f.lf), f.q1) AS whisker_low,
       greatest(max(v.v) FILTER (WHERE v.v <= f.uf), f.q3) AS whisker_high,
       count(*) FILTER (WHERE v.v < f.lf OR v.v > f.uf) AS n_outliers
FROM fences f JOIN vals v ON v.store_type = f.store_type
GROUP BY f.store_type, f.n, f.q1, f.median, f.q3
