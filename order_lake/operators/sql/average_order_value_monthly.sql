SELECT strftime(dt, '%Y-%m') AS ym, count(DISTINCT order_id) AS orders, round(sum(sales), 2) AS total_sales,
       CASE WHEN count(DISTINCT order_id) > 0 THEN round(sum(sales) / count(DISTINCT order_id), 2) END AS avg_order_value
FROM fact_order_line
GROUP BY 1
ORDER BY 1
