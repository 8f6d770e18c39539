SELECT CAST(date_trunc('week', dt) AS DATE) AS week_start, count(*) AS lines, round(sum(sales), 2) AS total_sales
FROM fact_order_line
GROUP BY 1
ORDER BY 1
