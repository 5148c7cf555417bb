SELECT captured_at::DATE AS ref_date, ticker, count(*) AS captures,
       first(file_id ORDER BY captured_at, file_id) AS first_file_id,
       first(price ORDER BY captured_at, file_id) AS first_price,
       last(file_id ORDER BY captured_at, file_id) AS last_file_id,
       last(price ORDER BY captured_at, file_id) AS last_price,
       first_price IS DISTINCT FROM last_price AS revised, count(DISTINCT price) AS distinct_prices
FROM (SELECT DISTINCT *, if(isnan(regularMarketPrice), NULL, regularMarketPrice) AS price
      FROM raw_quotes)
GROUP BY ref_date, ticker HAVING count(*) >= 2
