SELECT ref_date, coalesce(sector, 'None') AS sector, count(*) AS tickers,
       coalesce(sum(market_cap), 0) AS market_cap,
       coalesce(sum(price * volume) FILTER (volume > 0), 0) AS traded_value
FROM ({{daily_quotes}}) GROUP BY ALL
