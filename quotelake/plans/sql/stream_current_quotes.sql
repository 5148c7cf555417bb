SELECT ticker, captured_at, file_id, longName AS company_name, price,
       CASE WHEN isfinite(dayLow) AND isfinite(dayHigh) THEN dayHigh - dayLow END AS day_range,
       volume
FROM ({{priced_captures}})
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY captured_at DESC, file_id DESC) = 1
