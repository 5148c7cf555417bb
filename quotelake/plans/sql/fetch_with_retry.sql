WITH requests AS (
    SELECT DISTINCT run_id, ticker || '.SA' AS symbol
    FROM extraction_runs, symbols WHERE ticker IS NOT NULL),
calls AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, symbol ORDER BY reply_id) AS attempt
    FROM provider_replies),
successes AS (
    SELECT * FROM calls WHERE attempt <= 3 AND json_type(try_cast(body AS JSON)) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY run_id, symbol ORDER BY attempt) = 1)
SELECT r.run_id, r.symbol,
       CASE WHEN s.body IS NULL THEN 'failed'
            WHEN len(json_keys(s.body)) = 0 THEN 'empty' ELSE 'ok' END AS status,
       coalesce(s.attempt, 3)::INT AS attempts, s.reply_id, s.body, f.error AS last_error
FROM requests r
LEFT JOIN successes s ON s.run_id = r.run_id AND s.symbol = r.symbol
LEFT JOIN calls f
       ON f.run_id = r.run_id AND f.symbol = r.symbol AND f.attempt = coalesce(s.attempt - 1, 3)
