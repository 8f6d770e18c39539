-- Each value's most frequent trimmed form; ties go to the smallest form.
WITH f AS (
  SELECT *, trim(state, s) AS st, trim(city, s) AS ci, trim(ship_mode, s) AS sm
  FROM fact_order_line, (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(133) || chr(160) || chr(8199) || chr(8239) || chr(12288) AS s)
),
states AS (SELECT lower(st) AS v, st AS best FROM f WHERE st IS NOT NULL GROUP BY st QUALIFY row_number() OVER (PARTITION BY lower(st) ORDER BY count(*) DESC, st) = 1),
cities AS (SELECT lower(ci) AS v, ci AS best FROM f WHERE ci IS NOT NULL GROUP BY ci QUALIFY row_number() OVER (PARTITION BY lower(ci) ORDER BY count(*) DESC, ci) = 1),
modes AS (SELECT lower(sm) AS v, sm AS best FROM f WHERE sm IS NOT NULL GROUP BY sm QUALIFY row_number() OVER (PARTITION BY lower(sm) ORDER BY count(*) DESC, sm) = 1)
SELECT order_id, order_date_key, ship_date_key, customer_id, product_id, modes.best, cities.best, states.best, postal_code, sales, dt
FROM f LEFT JOIN states ON lower(st) = states.v LEFT JOIN cities ON lower(ci) = cities.v LEFT JOIN modes ON lower(sm) = modes.v
