WITH d AS (
  SELECT dt, count(*) AS c
  FROM fact_order_line
  GROUP BY order_id, order_date_key, ship_date_key, customer_id, product_id, ship_mode, city, state, postal_code, sales, dt
)
SELECT dt, sum(c) AS rows, count(*) AS distinct_rows
FROM d GROUP BY dt HAVING min(c) >= 2 ORDER BY dt
