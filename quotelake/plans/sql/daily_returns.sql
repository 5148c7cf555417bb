-- The daily prices that have a plausible return against the previous snapshot.
WITH prices AS ({{daily_prices}})
SELECT p.*, c.baseline_date, b.price AS baseline_price, b.sector AS baseline_sector,
       b.market_cap AS baseline_market_cap, p.price / b.price - 1 AS daily_return
FROM prices p
JOIN ({{snapshot_calendar}}) c ON c.ref_date = p.ref_date
JOIN prices b ON b.ticker = p.ticker AND b.ref_date = c.baseline_date
WHERE abs(p.price / b.price - 1) < 0.3
