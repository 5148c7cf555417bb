SELECT ticker, date_trunc('hour', captured_at) AS hour_start, count(*) AS captures,
       first(price ORDER BY captured_at, file_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY captured_at, file_id) AS close_price
FROM ({{priced_captures}}) GROUP BY ALL
