WITH d AS (SELECT dt, sum(sales) AS s FROM fact_order_line GROUP BY dt)
SELECT dt, coalesce(round(sum(s) OVER (PARTITION BY year(dt) ORDER BY dt ROWS UNBOUNDED PRECEDING), 2), 0) AS ytd_sales
FROM d
ORDER BY dt
