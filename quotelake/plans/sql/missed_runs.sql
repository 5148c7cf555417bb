WITH files AS (
    SELECT split_part(uri, '/year=', 1) AS feed, landed_at FROM landed_files
    WHERE contains(uri, '/year=') AND ends_with(uri, '.parquet')),
days AS (
    SELECT feed, unnest(generate_series(min(landed_at)::DATE, max(landed_at)::DATE,
                                        INTERVAL 1 DAY))::DATE AS missed_date
    FROM files GROUP BY feed)
SELECT feed, missed_date, max(landed_at) FILTER (landed_at::DATE < missed_date) AS last_landed_at,
       min(landed_at) FILTER (landed_at::DATE > missed_date) AS next_landed_at
FROM days JOIN files USING (feed)
WHERE isodow(missed_date) BETWEEN 2 AND 6
GROUP BY feed, missed_date
HAVING NOT bool_or(landed_at::DATE = missed_date)
