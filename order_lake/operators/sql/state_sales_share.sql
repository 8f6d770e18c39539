WITH s AS (SELECT state, sum(sales) AS s FROM fact_order_line GROUP BY state),
     t AS (SELECT sum(sales) AS g FROM fact_order_line)
SELECT state, round(s, 2) AS total_sales,
       CASE WHEN g <> 0 THEN round(100 * s / g, 4) END AS share_pct
FROM s, t
