-- Reference result of comparable_sales_growth (DuckDB); follows the shared steps in layers.sql.
SELECT n.store_date, count(*) AS n_stores, sum(n.total) AS sales, sum(p.total) AS prior_sales,
       CAST(sum(n.total) AS DOUBLE) / nullif(CAST(sum(p.total) AS DOUBLE), 0) - 1 AS growth
FROM (SELECT store_id, store_date, sum(store_weekly_sales) AS total FROM fact WHERE store_weekly_sales IS NOT NULL GROUP BY ALL) n
JOIN (SELECT store_id, store_date, sum(store_weekly_sales) AS total FROM fact WHERE store_weekly_sales IS NOT NULL GROUP BY ALL) p
  ON p.store_id = n.store_id AND p.store_date = n.store_date - 364
GROUP BY n.store_date
