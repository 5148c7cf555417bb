SELECT ticker, count(*) AS estimated_rows, (SELECT count(*) FROM raw_quotes) AS total_rows
FROM raw_quotes GROUP BY ticker
HAVING 100 * count(*) >= (SELECT count(*) FROM raw_quotes)
