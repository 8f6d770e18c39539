WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY partition_prefix ORDER BY checked_at DESC, ok ASC) AS rn,
         count(*) OVER (PARTITION BY partition_prefix) AS checks,
         min(checked_at) OVER (PARTITION BY partition_prefix) AS first_checked_at,
         max(checked_at) OVER (PARTITION BY partition_prefix) AS last_checked_at
  FROM partition_status
)
SELECT partition_prefix, ok, message, checks, first_checked_at, last_checked_at FROM r WHERE rn = 1
