WITH outcomes AS ({{fetch_with_retry}}),
working AS (SELECT DISTINCT symbol AS working_symbol FROM outcomes WHERE status = 'ok')
SELECT symbol, count(*) AS runs, sum(attempts)::BIGINT AS wasted_calls,
       last(last_error ORDER BY run_id) FILTER (last_error IS NOT NULL) AS last_error,
       working_symbol
FROM outcomes
LEFT JOIN working ON working_symbol = trim(replace(upper(symbol), '.SA', ''), ' ') || '.SA'
WHERE symbol NOT IN (FROM working)
GROUP BY symbol, working_symbol
