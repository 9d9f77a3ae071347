-- Reference result of sales_reporting_gaps (DuckDB); follows the shared steps in layers.sql.
-- Every week of every pair is listed; unbroken runs of weeks without sales are numbered alike.
, seen AS (SELECT DISTINCT store_id, dept_id, store_date - CAST((isodow(store_date) + 2) % 7 AS INTEGER) AS week
           FROM merged_sales WHERE weekly_sales IS NOT NULL),
pair_weeks AS (
  SELECT store_id, dept_id, CAST(unnest(generate_series(CAST(min(week) AS TIMESTAMP),
         (SELECT CAST(max(week) AS TIMESTAMP) FROM seen), INTERVAL 7 DAY)) AS DATE) AS week
  FROM seen GROUP BY store_id, dept_id),
missed AS (
  SELECT p.*, (p.week - DATE '2000-01-07') // 7
              - row_number() OVER (PARTITION BY p.store_id, p.dept_id ORDER BY p.week) AS run,
         EXISTS (SELECT 1 FROM seen s WHERE s.store_id = p.store_id AND s.week = p.week) AS store_reported
  FROM pair_weeks p ANTI JOIN seen USING (store_id, dept_id, week))
SELECT store_id, dept_id, min(week) AS first_week, max(week) AS last_week, count(*) AS n_weeks,
       max(week) = (SELECT max(week) FROM seen) AS still_open, NOT bool_or(store_reported) AS store_silent
FROM missed GROUP BY store_id, dept_id, run
