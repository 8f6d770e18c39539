SELECT order_id, count(*) AS lines, round(sum(sales), 2) AS total_sales, min(dt) AS first_dt, max(dt) AS last_dt
FROM fact_order_line
WHERE order_id IS NOT NULL
GROUP BY order_id
