WITH quotes AS (SELECT * FROM ({{daily_prices}}) WHERE longName <> ''),
firsts AS (FROM quotes QUALIFY ref_date = min(ref_date) OVER (PARTITION BY ticker)),
lasts AS (FROM quotes QUALIFY ref_date = max(ref_date) OVER (PARTITION BY ticker))
SELECT o.ticker AS old_ticker, n.ticker AS new_ticker, n.ref_date AS changed_on,
       n.longName AS company_name, n.price - o.price AS price_change
FROM firsts n
JOIN ({{snapshot_calendar}}) c ON c.ref_date = n.ref_date
JOIN lasts o ON o.longName = n.longName AND o.ref_date = c.baseline_date
QUALIFY count(*) OVER (PARTITION BY n.longName, n.ref_date) = 1
