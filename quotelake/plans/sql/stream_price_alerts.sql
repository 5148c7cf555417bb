SELECT ticker, file_id, captured_at, price, lag(captured_at) OVER history AS previous_captured_at,
       lag(price) OVER history AS previous_price, price / previous_price - 1 AS price_move
FROM ({{priced_captures}})
WINDOW history AS (PARTITION BY ticker ORDER BY captured_at, file_id)
QUALIFY abs(price_move) >= 0.1
