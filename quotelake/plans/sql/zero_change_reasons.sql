WITH quotes AS (
    SELECT ref_date, ticker, min(ref_date) OVER (PARTITION BY ticker) AS first_date,
           CASE WHEN isfinite(regularMarketPrice) THEN regularMarketPrice END AS price
    FROM ({{daily_quotes}}))
SELECT q.ref_date, q.ticker,
       CASE WHEN c.baseline_date IS NULL THEN 'first_load' WHEN q.price IS NULL THEN 'no_price'
            WHEN q.ref_date = q.first_date THEN 'new_ticker' WHEN b.ticker IS NULL THEN 'absent'
            WHEN b.price IS NULL THEN 'no_baseline_price' WHEN b.price = q.price THEN 'flat'
       END AS reason,
       own.ref_date AS last_price_date, q.price - own.price AS own_change
FROM quotes q
JOIN ({{snapshot_calendar}}) c ON c.ref_date = q.ref_date
LEFT JOIN quotes b ON b.ticker = q.ticker AND b.ref_date = c.baseline_date
ASOF LEFT JOIN (FROM quotes WHERE price IS NOT NULL) own
     ON own.ticker = q.ticker AND q.ref_date > own.ref_date
WHERE reason IS NOT NULL
