WITH o AS (
  SELECT DISTINCT path, regexp_replace(path, '^s3://retail-landing/', '') AS key FROM drop_files
)
SELECT path, regexp_replace(key, '/[^/]*$', '') AS folder,
  CASE
    WHEN starts_with(regexp_extract(key, '([^/]*)$', 1), '_') THEN 'marker'
    WHEN NOT starts_with(key, 'raw/') THEN 'prefix'
    WHEN NOT list_bool_or(list_transform(string_split(key, '/'), lambda s: regexp_full_match(s, 'dt=[0-9]{4}-[0-9]{2}-[0-9]{2}'))) THEN 'folder'
    ELSE 'file_name'
  END AS reason
FROM o
WHERE NOT regexp_full_match(key, 'raw/feed=[0-9]{4}/dt=[0-9]{4}-[0-9]{2}-[0-9]{2}/orders_[0-9]{8}\.csv')
