WITH k AS (
  SELECT *,
    CASE WHEN regexp_full_match(CAST(order_date_key AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d') END AS od,
    CASE WHEN regexp_full_match(CAST(ship_date_key AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(ship_date_key AS VARCHAR), '%Y%m%d') END AS sd
  FROM fact_order_line
), dist AS (
  SELECT dt, count(*) AS distinct_rows FROM (
    SELECT DISTINCT order_id, order_date_key, ship_date_key, customer_id, product_id, ship_mode, city, state, postal_code, sales, dt
    FROM fact_order_line
  ) GROUP BY dt
)
SELECT k.dt, count(*) AS rows,
  count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
  count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
  count(*) FILTER (WHERE sales IS NULL) AS null_sales,
  count(*) FILTER (WHERE ship_date_key IS NULL) AS null_ship_date_key,
  count(*) FILTER (WHERE sales < 0) AS negative_sales,
  count(*) FILTER (WHERE order_date_key IS NOT NULL AND order_date_key <> CAST(strftime(k.dt, '%Y%m%d') AS INTEGER)) AS order_key_mismatch,
  count(*) FILTER (WHERE od IS NOT NULL AND sd IS NOT NULL AND sd < od) AS ship_before_order,
  count(*) - any_value(distinct_rows) AS repeated_rows
FROM k JOIN dist USING (dt)
GROUP BY k.dt ORDER BY k.dt
