SELECT event_id, arg_min(event_time, received_at) AS event_time, min(received_at) AS received_at,
       CAST(arg_min(len(Records), received_at) AS INTEGER) AS records
FROM arrival_events
GROUP BY event_id
