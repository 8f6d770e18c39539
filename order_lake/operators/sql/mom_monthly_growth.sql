WITH m AS (
  SELECT year(dt) * 12 + month(dt) - 1 AS mi, strftime(dt, '%Y-%m') AS ym, sum(sales) AS s
  FROM fact_order_line GROUP BY 1, 2
)
SELECT c.ym, round(c.s, 2) AS total_sales, round(p.s, 2) AS prior_month_sales,
       CASE WHEN p.s <> 0 AND c.s IS NOT NULL THEN round(100 * (c.s - p.s) / p.s, 2) END AS growth_pct
FROM m c LEFT JOIN m p ON p.mi = c.mi - 1
ORDER BY c.ym
