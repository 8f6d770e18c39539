WITH p AS (
  SELECT CAST(year(dt) AS INTEGER) AS year, CAST(quarter(dt) AS INTEGER) AS quarter,
         strftime(dt, '%Y-%m') AS ym, sales
  FROM fact_order_line
)
SELECT 'month' AS level, year, quarter, ym, round(sum(sales), 2) AS total_sales FROM p GROUP BY year, quarter, ym
UNION ALL
SELECT 'quarter', year, quarter, NULL, round(sum(sales), 2) FROM p GROUP BY year, quarter
UNION ALL
SELECT 'year', year, NULL, NULL, round(sum(sales), 2) FROM p GROUP BY year
UNION ALL
SELECT 'total', NULL, NULL, NULL, round(sum(sales), 2) FROM p
