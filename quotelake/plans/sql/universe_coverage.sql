WITH universe AS (
    SELECT DISTINCT replace(ticker, '.SA', '') AS member FROM symbols WHERE ticker IS NOT NULL),
days AS (
    SELECT ref_date, (SELECT count(*) FROM universe) AS listed, count(member) AS captured,
           count(member) FILTER (price IS NOT NULL) AS priced, count(*) - count(member) AS unlisted
    FROM ({{daily_quotes}}) LEFT JOIN universe ON member = ticker
    GROUP BY ref_date)
SELECT ref_date, listed, captured, priced, listed - captured AS missing, unlisted,
       captured / nullif(listed, 0) AS coverage
FROM days
