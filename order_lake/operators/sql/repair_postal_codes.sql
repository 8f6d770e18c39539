-- Codes with their leading zeros; missing ones from the place, if it has a single code.
WITH f AS (
  SELECT *,
    CASE WHEN regexp_full_match(postal_code, '[0-9]{1,5}(\.0)?') THEN lpad(regexp_extract(postal_code, '^[0-9]+'), 5, '0') ELSE postal_code END AS code,
    lower(trim(state, s)) AS st, lower(trim(city, s)) AS ci
  FROM fact_order_line, (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(133) || chr(160) || chr(8199) || chr(8239) || chr(12288) AS s)
),
p AS (
  SELECT st, ci, min(code) AS known FROM f WHERE regexp_full_match(code, '[0-9]{5}') AND st IS NOT NULL AND ci IS NOT NULL
  GROUP BY st, ci HAVING count(DISTINCT code) = 1
)
SELECT order_id, order_date_key, ship_date_key, customer_id, product_id, ship_mode, city, state,
  CASE WHEN coalesce(code, '') = '' THEN coalesce(known, code) ELSE code END AS postal_code, sales, dt
FROM f LEFT JOIN p USING (st, ci)
