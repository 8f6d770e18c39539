WITH d AS (SELECT dt, sum(sales) AS s FROM fact_order_line GROUP BY dt HAVING sum(sales) IS NOT NULL),
b AS (
  SELECT x.dt, x.s, count(y.s) AS n, avg(y.s) AS m, stddev_samp(y.s) AS sd
  FROM d x JOIN d y ON y.dt BETWEEN x.dt - 28 AND x.dt - 1
  GROUP BY x.dt, x.s
)
SELECT dt, s AS total_sales, m AS baseline_mean, sd AS baseline_sd, (s - m) / sd AS z
FROM b
WHERE n >= 14 AND sd > 0 AND abs(s - m) > 3 * sd
ORDER BY dt
