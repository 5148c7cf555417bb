-- The capture dates of the whole table, each with the one before it.
SELECT ref_date, lag(ref_date) OVER (ORDER BY ref_date) AS baseline_date
FROM (SELECT DISTINCT captured_at::DATE AS ref_date FROM raw_quotes)
