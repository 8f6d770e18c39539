WITH k AS (
  SELECT *,
    CASE WHEN regexp_full_match(CAST(order_date_key AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d') END AS od,
    CASE WHEN regexp_full_match(CAST(ship_date_key AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(ship_date_key AS VARCHAR), '%Y%m%d') END AS sd
  FROM fact_order_line
)
SELECT order_id, order_date_key, ship_date_key, customer_id, product_id, ship_mode, city, state, postal_code,
       sales, dt, CAST(datediff('day', od, sd) AS INTEGER) AS lag_days
FROM k
WHERE od IS NOT NULL AND sd IS NOT NULL AND sd < od
