-- Every subtotal of the fact joined to the attributes of each key's latest extract line.
WITH e AS (
  SELECT *, CASE
    WHEN regexp_full_match(order_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(order_date, '%m/%d/%Y')
    WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(order_date, '%Y-%m-%d') END AS d
  FROM order_extract
),
c AS (SELECT customer_id, segment FROM e QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY d DESC NULLS LAST, row_id DESC) = 1),
s AS (SELECT state, region FROM e QUALIFY row_number() OVER (PARTITION BY state ORDER BY d DESC NULLS LAST, row_id DESC) = 1),
p AS (SELECT product_id, category FROM e QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY d DESC NULLS LAST, row_id DESC) = 1),
f AS (
  SELECT year(dt)::INT AS year, region, segment, category, order_id, f.customer_id, sales
  FROM fact_order_line f LEFT JOIN c USING (customer_id) LEFT JOIN s USING (state) LEFT JOIN p USING (product_id)
)
SELECT concat_ws('+', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(region) = 0 THEN 'region' END,
    CASE WHEN grouping(segment) = 0 THEN 'segment' END, CASE WHEN grouping(category) = 0 THEN 'category' END) AS grouped_by,
  year, region, segment, category, count(*) AS lines, count(DISTINCT order_id) AS orders,
  count(DISTINCT customer_id) AS customers, round(sum(sales), 2) AS total_sales
FROM f GROUP BY CUBE (year, region, segment, category)
HAVING count(*) > 0
