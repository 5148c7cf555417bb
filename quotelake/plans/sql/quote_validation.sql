WITH quotes AS (
    SELECT DISTINCT file_id, ticker, captured_at, volume,
           CASE WHEN isfinite(regularMarketPrice) THEN regularMarketPrice END AS price,
           CASE WHEN isfinite(dayLow) THEN dayLow END AS low,
           CASE WHEN isfinite(dayHigh) THEN dayHigh END AS high
    FROM raw_quotes),
checks AS (
    SELECT file_id, ticker, captured_at,
           price IS NULL AS no_price, price <= 0 AS price_not_positive,
           low IS NULL OR high IS NULL AS no_range, low > high AS low_above_high,
           low <= high AND (price < low OR price > high) AS price_outside_range,
           volume < 0 AS negative_volume
    FROM quotes)
SELECT file_id, ticker, captured_at, rule
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (file_id, ticker, captured_at))
      INTO NAME rule VALUE broken)
WHERE broken
