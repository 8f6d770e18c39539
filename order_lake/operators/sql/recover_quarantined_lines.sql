-- The one date that the order's readable lines name, else the line's own date read day first.
WITH e AS (
  SELECT row_id, order_id, order_date, CASE
    WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(order_date, '%m/%d/%Y')
    WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d') END::DATE AS d
  FROM order_extract
),
o AS (SELECT order_id, min(d) AS day FROM e WHERE order_id <> '' GROUP BY order_id HAVING count(DISTINCT d) = 1),
q AS (
  SELECT e.*, o.day, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y') END::DATE AS own
  FROM e LEFT JOIN o USING (order_id) WHERE d IS NULL
)
SELECT row_id, order_id, order_date, coalesce(day, own) AS recovered_date,
  CASE WHEN day IS NOT NULL THEN 'order' WHEN own IS NOT NULL THEN 'day-first' END AS source
FROM q
