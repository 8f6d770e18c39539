WITH a AS (
  SELECT DISTINCT customer_id, date_trunc('month', dt) AS m FROM fact_order_line WHERE customer_id IS NOT NULL
), f AS (SELECT customer_id, min(m) AS c FROM a GROUP BY customer_id),
sz AS (SELECT c, count(*) AS cohort_size FROM f GROUP BY c),
act AS (
  SELECT f.c, CAST((year(a.m) - year(f.c)) * 12 + month(a.m) - month(f.c) AS INTEGER) AS months_since,
         count(*) AS active_customers
  FROM a JOIN f USING (customer_id) GROUP BY 1, 2
)
SELECT strftime(act.c, '%Y-%m') AS cohort, months_since, active_customers, cohort_size,
       round(100.0 * active_customers / cohort_size, 2) AS retention_pct
FROM act JOIN sz USING (c)
