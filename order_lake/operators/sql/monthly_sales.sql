SELECT strftime(dt, '%Y-%m') AS ym, round(sum(sales), 2) AS total_sales
FROM fact_order_line
GROUP BY 1
ORDER BY 1
