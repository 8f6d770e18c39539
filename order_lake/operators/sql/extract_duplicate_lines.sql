SELECT row_id, order_id, count(*) AS copies
FROM order_extract
GROUP BY row_id, order_id, order_date, ship_date, ship_mode, customer_id, segment, country, city, state,
         postal_code, region, product_id, category, sub_category, product_name, sales
HAVING count(*) > 1
