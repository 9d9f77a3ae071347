-- Reference result of holiday_lift_by_department (DuckDB); follows the shared steps in layers.sql.
SELECT dept_id, store_date, count(*) AS n_stores, sum(amount) AS holiday_sales, sum(usual) AS usual_sales,
       CAST(sum(amount) AS DOUBLE) / nullif(sum(usual), 0) - 1 AS lift
FROM (SELECT h.store_id, h.dept_id, h.store_date, any_value(h.weekly_sales) AS amount,
             CAST(sum(o.weekly_sales) AS DOUBLE) / count(*) AS usual
      FROM merged_sales h JOIN merged_sales o
        ON o.store_id = h.store_id AND o.dept_id = h.dept_id AND abs(o.store_date - h.store_date) <= 28
      WHERE h.isholiday AND NOT o.isholiday AND h.weekly_sales IS NOT NULL AND o.weekly_sales IS NOT NULL
      GROUP BY h.store_id, h.dept_id, h.store_date)
GROUP BY dept_id, store_date
