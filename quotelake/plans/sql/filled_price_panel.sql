WITH quotes AS ({{daily_quotes}}),
spans AS (SELECT ticker, max(ref_date) AS last_date FROM quotes GROUP BY ticker),
panel AS (SELECT ticker, ref_date FROM spans JOIN ({{snapshot_calendar}}) ON ref_date <= last_date)
SELECT g.ticker, g.ref_date, p.price, p.ref_date AS price_date,
       (g.ref_date - p.ref_date)::INT AS age_days
FROM panel g
ASOF JOIN (FROM quotes WHERE price IS NOT NULL) p
     ON p.ticker = g.ticker AND g.ref_date >= p.ref_date
