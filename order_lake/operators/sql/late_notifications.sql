SELECT event_id, event_time, received_at, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM arrival_events
WHERE (epoch_us(received_at) - epoch_us(event_time)) / 1e6 > 3600
