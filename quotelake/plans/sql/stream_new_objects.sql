SELECT object_uri, event_time, min(received_at) AS first_received_at,
       count(DISTINCT delivery_id) AS deliveries
FROM ({{message_records}})
WHERE object_uri IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
