WITH a AS (
  SELECT 's3://' || r.s3.bucket.name || '/' || r.s3.object.key AS path, event_time
  FROM (SELECT event_time, unnest(Records) AS r FROM arrival_events)
  WHERE starts_with(r.eventName, 'ObjectCreated') AND r.s3.bucket.name IS NOT NULL AND r.s3.object.key IS NOT NULL
)
SELECT d.path, d.modification_time, d.length
FROM drop_files d
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.path = d.path AND a.event_time >= d.modification_time)
