SELECT f.file_id, f.landed_at, m.delivery_id,
       (epoch_us(m.received_at) - epoch_us(f.landed_at)) / 1e6 AS latency_seconds
FROM landed_files f
LEFT JOIN (FROM ({{message_records}}) WHERE pos = 0) m
       ON m.object_uri = f.uri
      AND m.received_at BETWEEN f.landed_at AND f.landed_at + INTERVAL 15 MINUTE
QUALIFY row_number() OVER (PARTITION BY f.file_id ORDER BY m.received_at, m.delivery_id) = 1
