WITH k AS (
  SELECT *,
    CASE WHEN regexp_full_match(CAST(order_date_key AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d') END AS od,
    CASE WHEN regexp_full_match(CAST(ship_date_key AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(ship_date_key AS VARCHAR), '%Y%m%d') END AS sd
  FROM fact_order_line
), l AS (SELECT ship_mode, CAST(datediff('day', od, sd) AS INTEGER) AS lag FROM k WHERE od IS NOT NULL AND sd IS NOT NULL)
SELECT ship_mode, count(*) AS lines, min(lag) AS min_lag, max(lag) AS max_lag, avg(lag) AS avg_lag,
       count(*) FILTER (WHERE lag < 0) AS negative_lines
FROM l
GROUP BY ship_mode
