SELECT dt, round(sum(sales), 2) AS total_sales
FROM fact_order_line
GROUP BY dt
ORDER BY dt
