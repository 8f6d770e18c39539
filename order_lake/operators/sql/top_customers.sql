SELECT customer_id, round(sum(sales), 2) AS total_sales
FROM fact_order_line
GROUP BY customer_id
ORDER BY total_sales DESC NULLS LAST, customer_id ASC NULLS LAST
LIMIT 10
