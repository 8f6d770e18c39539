SELECT state, round(sum(sales), 2) AS total_sales
FROM fact_order_line
GROUP BY state
ORDER BY total_sales DESC NULLS LAST, state ASC NULLS LAST
LIMIT 10
