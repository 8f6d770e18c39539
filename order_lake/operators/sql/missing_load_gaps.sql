WITH cal AS (
  SELECT CAST(unnest(generate_series(DATE '2015-01-01', DATE '2018-12-31', INTERVAL 1 DAY)) AS DATE) AS dt
), miss AS (
  SELECT dt FROM cal WHERE dt NOT IN (SELECT DISTINCT dt FROM fact_order_line)
), g AS (
  SELECT dt, dt - CAST(row_number() OVER (ORDER BY dt) AS INTEGER) AS island FROM miss
)
SELECT min(dt) AS gap_start, max(dt) AS gap_end, CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY island ORDER BY 1
