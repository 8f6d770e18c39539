SELECT ship_mode, count(*) AS lines, round(sum(sales), 2) AS total_sales, round(avg(sales), 2) AS avg_line_sales
FROM fact_order_line
GROUP BY ship_mode
