SELECT product_id, count(*) AS lines, round(sum(sales), 2) AS total_sales
FROM fact_order_line
GROUP BY product_id
ORDER BY total_sales DESC NULLS LAST, product_id ASC NULLS LAST
LIMIT 10
