SELECT strftime(captured_at, '%Y') AS year, strftime(captured_at, '%m') AS month,
       strftime(captured_at, '%d') AS day, count(*) AS quotes, count(DISTINCT ticker) AS tickers,
       count(DISTINCT file_id) AS source_files,
       count(*) FILTER (regularMarketPrice IS NULL OR isnan(regularMarketPrice)) AS null_prices,
       min(captured_at) AS first_capture, max(captured_at) AS last_capture
FROM (SELECT DISTINCT * FROM raw_quotes)
GROUP BY ALL
