WITH RECURSIVE names AS (SELECT DISTINCT ticker, longName FROM raw_quotes WHERE longName <> ''),
reachable AS (
    SELECT DISTINCT ticker, ticker AS other FROM raw_quotes
    UNION
    SELECT r.ticker, b.ticker
    FROM reachable r JOIN names a ON a.ticker = r.other JOIN names b ON b.longName = a.longName),
members AS (SELECT ticker, min(other) AS issuer FROM reachable GROUP BY ticker),
issuers AS (
    SELECT issuer, count(DISTINCT ticker) AS tickers,
           count(DISTINCT nullif(longName, '')) AS company_names,
           min(captured_at)::DATE AS first_date, max(captured_at)::DATE AS last_date
    FROM members JOIN raw_quotes USING (ticker) GROUP BY issuer)
SELECT ticker, issuers.* FROM members JOIN issuers USING (issuer)
