SELECT ref_date,
       CASE grouping(own_sector, own_type) WHEN 0 THEN 'kind' WHEN 1 THEN 'sector' ELSE 'market' END
           AS level,
       coalesce(own_sector, 'ALL') AS sector, coalesce(own_type, 'ALL') AS quote_type,
       count(*) AS tickers, sum(market_cap) AS market_cap,
       (sum(volume) FILTER (volume >= 0))::BIGINT AS volume,
       avg(dayHigh - dayLow) FILTER (isfinite(dayHigh) AND dayLow > 0 AND dayLow <= dayHigh)
           AS mean_range
FROM (SELECT *, coalesce(sector, 'None') AS own_sector, coalesce(quoteType, 'None') AS own_type
      FROM ({{daily_quotes}}))
GROUP BY ref_date, ROLLUP (own_sector, own_type)
