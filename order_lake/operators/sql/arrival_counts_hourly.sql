WITH m AS (
  SELECT event_id, arg_min(event_time, received_at) AS event_time, arg_min(Records, received_at) AS Records
  FROM arrival_events GROUP BY event_id
)
SELECT date_trunc('hour', timezone('UTC', event_time)) AS window_start, count(*) AS messages,
       sum(len(Records)) AS records,
       sum(len(list_filter(Records, lambda r: starts_with(r.eventName, 'ObjectCreated') AND r.s3.object.key IS NOT NULL))) AS created
FROM m
GROUP BY 1
ORDER BY 1
