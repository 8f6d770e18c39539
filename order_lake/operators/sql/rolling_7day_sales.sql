WITH d AS (SELECT dt, sum(sales) AS s FROM fact_order_line GROUP BY dt),
     cal AS (
       SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS dt FROM fact_order_line
     )
SELECT cal.dt,
       round((SELECT s FROM d WHERE d.dt = cal.dt), 2) AS day_sales,
       coalesce(round((SELECT sum(s) FROM d WHERE d.dt BETWEEN cal.dt - 6 AND cal.dt), 2), 0) AS sales_7d
FROM cal
ORDER BY cal.dt
