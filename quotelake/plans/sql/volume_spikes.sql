WITH quotes AS (SELECT * FROM ({{daily_quotes}}) WHERE volume >= 0)
SELECT q.ticker, q.ref_date, q.volume, count(*) AS history_quotes, avg(h.volume) AS usual_volume,
       q.volume / avg(h.volume) AS ratio
FROM quotes q JOIN quotes h ON h.ticker = q.ticker AND q.ref_date - h.ref_date BETWEEN 1 AND 28
GROUP BY q.ticker, q.ref_date, q.volume
HAVING count(*) >= 10 AND sum(h.volume) > 0 AND q.volume::HUGEINT * count(*) > 3 * sum(h.volume)
