WITH v AS (
  SELECT path, modification_time, regexp_replace(path, '^s3://retail-landing/', '') AS key FROM drop_files
  WHERE starts_with(path, 's3://retail-landing/')
), d AS (
  SELECT path, modification_time, regexp_extract(key, '^raw/feed=([0-9]{4})/', 1) AS feed,
         CAST(try_strptime(regexp_extract(key, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '%Y-%m-%d') AS DATE) AS dt
  FROM v WHERE regexp_full_match(key, 'raw/feed=[0-9]{4}/dt=[0-9]{4}-[0-9]{2}-[0-9]{2}/orders_[0-9]{8}\.csv')
)
SELECT path, modification_time, feed, dt,
       CAST(datediff('day', dt, CAST(timezone('UTC', modification_time) AS DATE)) AS INTEGER) AS days_late
FROM d
WHERE dt IS NOT NULL AND datediff('day', dt, CAST(timezone('UTC', modification_time) AS DATE)) > 1
