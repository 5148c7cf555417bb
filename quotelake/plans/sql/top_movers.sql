SELECT ref_date, if(daily_return > 0, 'gain', 'loss') AS side,
       (row_number() OVER (
           PARTITION BY ref_date, side ORDER BY abs(daily_return) DESC, ticker))::INT AS position,
       ticker, price, price - baseline_price AS price_change, daily_return
FROM ({{daily_returns}})
WHERE daily_return <> 0
QUALIFY position <= 10
