SELECT row_id, order_id, order_date,
       CASE WHEN order_date IS NULL OR regexp_full_match(order_date, '\s*') THEN 'missing' ELSE 'unparseable' END AS reason
FROM order_extract
WHERE (CASE
         WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(order_date, '%m/%d/%Y')
         WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')
       END) IS NULL
