WITH t AS (
  SELECT CAST(year(dt) AS INTEGER) AS year, state, round(sum(sales), 2) AS total_sales
  FROM fact_order_line GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_sales DESC NULLS LAST, state ASC NULLS LAST) AS rank
  FROM t
)
SELECT year, CAST(rank AS INTEGER) AS rank, state, total_sales FROM r WHERE rank <= 3
