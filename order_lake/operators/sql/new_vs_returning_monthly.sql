WITH cm AS (
  SELECT customer_id, date_trunc('month', dt) AS m, sum(sales) AS s
  FROM fact_order_line WHERE customer_id IS NOT NULL GROUP BY 1, 2
), f AS (SELECT customer_id, min(m) AS fm FROM cm GROUP BY 1)
SELECT strftime(m, '%Y-%m') AS ym,
       count(*) FILTER (WHERE m = fm) AS new_customers,
       count(*) FILTER (WHERE m > fm) AS returning_customers,
       coalesce(round(sum(s) FILTER (WHERE m = fm), 2), 0) AS new_sales,
       coalesce(round(sum(s) FILTER (WHERE m > fm), 2), 0) AS returning_sales
FROM cm JOIN f USING (customer_id)
GROUP BY m
ORDER BY 1
