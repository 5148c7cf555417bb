WITH files AS (
    SELECT captured_at::DATE AS ref_date, landed_at,
           (epoch_us(landed_at) - epoch_us(captured_at)) / 1e6 AS delay
    FROM (SELECT file_id, min(captured_at) AS captured_at FROM raw_quotes GROUP BY file_id)
    LEFT JOIN landed_files USING (file_id)),
days AS (
    SELECT ref_date, count(*) AS files, count(*) - count(landed_at) AS unlisted_files,
           count(*) FILTER (landed_at::DATE > ref_date) AS late_files,
           list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
    FROM files GROUP BY ref_date)
SELECT * EXCLUDE (delays), delays[(len(delays) + 1) // 2] AS median_delay,
       delays[(95 * len(delays) + 99) // 100] AS p95_delay, delays[-1] AS max_delay
FROM days
