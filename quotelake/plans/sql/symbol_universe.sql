SELECT *, count(*) OVER (PARTITION BY ticker) AS spellings
FROM (
    SELECT s.ticker || '.SA' AS id_ticker, replace(s.ticker || '.SA', '.SA', '') AS ticker,
           count(*) AS entries, count(DISTINCT list_id) AS lists
    FROM symbols s WHERE s.ticker IS NOT NULL GROUP BY s.ticker)
