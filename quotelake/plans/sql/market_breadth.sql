WITH quotes AS ({{daily_quotes}}),
days AS (
    SELECT q.ref_date, count(*) FILTER (q.price > b.price) AS advancing,
           count(*) FILTER (q.price < b.price) AS declining,
           count(*) FILTER (q.price = b.price) AS unchanged,
           count(*) FILTER (q.price IS NULL OR b.price IS NULL) AS not_comparable
    FROM quotes q
    JOIN ({{snapshot_calendar}}) c ON c.ref_date = q.ref_date
    LEFT JOIN quotes b ON b.ticker = q.ticker AND b.ref_date = c.baseline_date
    GROUP BY q.ref_date)
SELECT *, (sum(advancing - declining) OVER (ORDER BY ref_date))::BIGINT AS ad_line FROM days
