WITH texts AS (
    SELECT run_id, replace(symbol, '.SA', '') AS ticker,
           body ->> 'longName' AS longName, body ->> 'sector' AS sector,
           body ->> 'marketCap' AS marketCap, body ->> 'volume' AS volume,
           body ->> 'quoteType' AS quoteType, body ->> 'regularMarketPrice' AS regularMarketPrice,
           body ->> 'open' AS open, body ->> 'dayLow' AS dayLow, body ->> 'dayHigh' AS dayHigh
    FROM ({{fetch_with_retry}}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY run_id, ticker ORDER BY reply_id) = 1),
typed AS (
    SELECT run_id, ticker, longName, sector, quoteType,
           try_cast(regexp_extract(volume, '^ *[+-]?\d+ *$') AS BIGINT) AS volume,
           try_cast(regexp_extract(COLUMNS('^(marketCap|regularMarketPrice|open|dayLow|dayHigh)$'),
                                   '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE)
    FROM texts)
SELECT run_id, ticker, longName, sector, marketCap, volume, quoteType, regularMarketPrice, open,
       dayLow, dayHigh, started_at AS captured_at, strftime(started_at, '%Y') AS year,
       strftime(started_at, '%m') AS month, strftime(started_at, '%d') AS day
FROM typed JOIN extraction_runs USING (run_id)
