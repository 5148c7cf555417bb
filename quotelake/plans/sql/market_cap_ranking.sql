WITH ranked AS (
    SELECT ref_date, ticker, market_cap, row_number() OVER by_size AS position,
           market_cap / sum(market_cap) OVER (PARTITION BY ref_date) AS share,
           sum(market_cap) OVER by_size / sum(market_cap) OVER (PARTITION BY ref_date)
               AS cumulative_share
    FROM ({{daily_quotes}}) WHERE market_cap IS NOT NULL
    WINDOW by_size AS (PARTITION BY ref_date ORDER BY market_cap DESC, ticker))
SELECT r.*, b.position - r.position AS places_gained
FROM ranked r
JOIN ({{snapshot_calendar}}) c ON c.ref_date = r.ref_date
LEFT JOIN ranked b ON b.ticker = r.ticker AND b.ref_date = c.baseline_date
