-- Copies of each distinct row, divided by the greatest common divisor of the day's copies.
WITH rows_once AS (SELECT *, count(*) AS copies FROM fact_order_line GROUP BY ALL),
times AS (SELECT dt, list_reduce(list(copies), lambda a, b: gcd(a, b)) AS k FROM rows_once GROUP BY dt)
SELECT order_id, order_date_key, ship_date_key, customer_id, product_id, ship_mode, city, state, postal_code, sales, dt
FROM (SELECT r.*, unnest(range((r.copies // t.k)::BIGINT)) FROM rows_once r JOIN times t USING (dt))
