-- Attributes of each key's latest extract line.
WITH e AS (
  SELECT *, CASE
    WHEN regexp_full_match(order_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(order_date, '%m/%d/%Y')
    WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(order_date, '%Y-%m-%d') END AS d
  FROM order_extract
),
c AS (SELECT customer_id, segment FROM e QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY d DESC NULLS LAST, row_id DESC) = 1),
s AS (SELECT state, region FROM e QUALIFY row_number() OVER (PARTITION BY state ORDER BY d DESC NULLS LAST, row_id DESC) = 1),
p AS (SELECT product_id, category, sub_category, product_name FROM e QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY d DESC NULLS LAST, row_id DESC) = 1)
SELECT f.order_id, f.order_date_key, f.ship_date_key, f.customer_id, f.product_id, f.ship_mode, f.city, f.state, f.postal_code, f.sales, f.dt,
  c.segment, s.region, p.category, p.sub_category, p.product_name
FROM fact_order_line f LEFT JOIN c USING (customer_id) LEFT JOIN s USING (state) LEFT JOIN p USING (product_id)
