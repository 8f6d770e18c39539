SELECT customer_id, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT order_id) AS orders,
       count(*) AS lines, round(sum(sales), 2) AS total_sales
FROM fact_order_line
WHERE customer_id IS NOT NULL
GROUP BY customer_id
