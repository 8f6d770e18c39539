WITH c AS (
  SELECT customer_id, CAST(datediff('day', max(dt), DATE '2019-01-01') AS INTEGER) AS recency_days,
         count(DISTINCT order_id) AS frequency, coalesce(sum(sales), 0) AS monetary
  FROM fact_order_line WHERE customer_id IS NOT NULL GROUP BY customer_id
), p AS (
  SELECT *, count(*) OVER () AS n,
    row_number() OVER (ORDER BY recency_days DESC, customer_id) AS pr,
    row_number() OVER (ORDER BY frequency, customer_id) AS pf,
    row_number() OVER (ORDER BY monetary, customer_id) AS pm
  FROM c
), s AS (
  SELECT customer_id, recency_days, frequency, monetary,
    CAST(1 + floor(5 * (pr - 1) / n) AS INTEGER) AS r_score,
    CAST(1 + floor(5 * (pf - 1) / n) AS INTEGER) AS f_score,
    CAST(1 + floor(5 * (pm - 1) / n) AS INTEGER) AS m_score
  FROM p
)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm FROM s
