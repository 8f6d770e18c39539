-- Rows of the table, and rows where each column is filled.
WITH n AS (
  SELECT count(*) AS total, [count(order_id), count(order_date_key), count(ship_date_key), count(customer_id), count(product_id),
    count(ship_mode), count(city), count(state), count(postal_code), count(sales), count(dt)] AS filled
  FROM fact_order_line
)
SELECT i::INT, ['order_id', 'order_date_key', 'ship_date_key', 'customer_id', 'product_id', 'ship_mode', 'city', 'state', 'postal_code', 'sales', 'dt'][i],
  ['string', 'int', 'int', 'string', 'string', 'string', 'string', 'string', 'string', 'double', 'date'][i], total, filled[i]
FROM n, range(1, 12) t(i)
