WITH t AS (
  SELECT state, city, count(*) AS lines, round(sum(sales), 2) AS total_sales
  FROM fact_order_line WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY total_sales DESC NULLS LAST, city COLLATE "binary") AS rank FROM t
)
SELECT state, CAST(rank AS INTEGER) AS rank, city, lines, total_sales FROM r WHERE rank <= 3
