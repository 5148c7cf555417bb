SELECT ticker, period, date_trunc(period, ref_date)::DATE AS period_start, count(*) AS quotes,
       first(if(isfinite(open) AND open > 0, open, price) ORDER BY ref_date) AS open_price,
       max(if(isfinite(dayHigh) AND dayHigh > price, dayHigh, price)) AS high_price,
       min(if(dayLow > 0 AND dayLow < price, dayLow, price)) AS low_price,
       last(price ORDER BY ref_date) AS close_price,
       coalesce(sum(volume) FILTER (volume >= 0), 0)::BIGINT AS volume
FROM (SELECT *, unnest(['week', 'month']) AS period FROM ({{daily_prices}}))
GROUP BY ALL
