WITH cal AS (
  SELECT CAST(unnest(generate_series(DATE '2014-12-25', DATE '2019-01-07', INTERVAL 1 DAY)) AS DATE) AS dt
)
SELECT cal.dt, count(f.dt) AS rows_loaded
FROM cal LEFT JOIN fact_order_line f ON f.dt = cal.dt
GROUP BY cal.dt ORDER BY cal.dt
