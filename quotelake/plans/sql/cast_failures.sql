WITH cells AS (
    SELECT captured_at::DATE AS ref_date, file_id,
           unnest(['marketCap', 'regularMarketPrice', 'open', 'dayLow', 'dayHigh']) AS column_name,
           unnest([marketCap, regularMarketPrice, open, dayLow, dayHigh]) AS cell
    FROM (SELECT DISTINCT * FROM text_quotes)),
judged AS (
    SELECT *, count(*) OVER (PARTITION BY ref_date, column_name, cell) AS frequency,
           NOT regexp_full_match(cell, '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity) *')
               AS failed
    FROM cells)
SELECT ref_date, column_name, count(*) - count(cell) AS null_values,
       count(*) FILTER (NOT failed) AS numbers, count(*) FILTER (failed) AS failures,
       count(DISTINCT file_id) FILTER (failed) AS files_affected,
       first(cell ORDER BY frequency DESC, cell) FILTER (failed) AS top_failure
FROM judged GROUP BY ALL
