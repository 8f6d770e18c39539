WITH e AS (
  SELECT *,
    (CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(order_date, '%m/%d/%Y')
          WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d') END) IS NOT NULL AS od_ok,
    (CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(ship_date, '%m/%d/%Y')
          WHEN regexp_full_match(ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ship_date, '%Y-%m-%d') END) IS NOT NULL AS sd_ok,
    coalesce(regexp_full_match(sales, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*'), false) AS s_ok,
    coalesce(regexp_full_match(postal_code, '[0-9]{5}'), false) AS pc_ok
  FROM order_extract
), m AS (
  SELECT *,
    order_date IS NULL OR regexp_full_match(order_date, '\s*') AS od_m,
    ship_date IS NULL OR regexp_full_match(ship_date, '\s*') AS sd_m,
    sales IS NULL OR regexp_full_match(sales, '\s*') AS s_m,
    postal_code IS NULL OR regexp_full_match(postal_code, '\s*') AS pc_m
  FROM e
)
SELECT 'order_date' AS field, count(*) AS lines, count(*) FILTER (WHERE od_m) AS missing, count(*) FILTER (WHERE NOT od_m AND NOT od_ok) AS invalid FROM m
UNION ALL
SELECT 'ship_date', count(*), count(*) FILTER (WHERE sd_m), count(*) FILTER (WHERE NOT sd_m AND NOT sd_ok) FROM m
UNION ALL
SELECT 'sales', count(*), count(*) FILTER (WHERE s_m), count(*) FILTER (WHERE NOT s_m AND NOT s_ok) FROM m
UNION ALL
SELECT 'postal_code', count(*), count(*) FILTER (WHERE pc_m), count(*) FILTER (WHERE NOT pc_m AND NOT pc_ok) FROM m
