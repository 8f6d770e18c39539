SELECT state, strftime(dt, '%Y-%m') AS ym, count(*) AS lines, round(sum(sales), 2) AS total_sales
FROM fact_order_line
GROUP BY 1, 2
