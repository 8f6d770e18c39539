SELECT category, sub_category, count(*) AS lines,
       round(sum(CASE WHEN regexp_full_match(sales, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
                      THEN CAST(trim(sales) AS DOUBLE) END), 2) AS total_sales
FROM order_extract
GROUP BY 1, 2
