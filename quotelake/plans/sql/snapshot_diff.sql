WITH quotes AS ({{daily_quotes}}),
dates AS (SELECT * FROM ({{snapshot_calendar}}) WHERE baseline_date IS NOT NULL),
newer AS (SELECT d.*, q.* EXCLUDE (ref_date) FROM dates d JOIN quotes q ON q.ref_date = d.ref_date),
older AS (
    SELECT d.*, q.* EXCLUDE (ref_date) FROM dates d JOIN quotes q ON q.ref_date = d.baseline_date)
SELECT ref_date, ticker, baseline_date,
       CASE WHEN o.ticker IS NULL THEN 'added' WHEN n.ticker IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN concat_ws(',',
           CASE WHEN n.longName IS DISTINCT FROM o.longName THEN 'longName' END,
           CASE WHEN n.sector IS DISTINCT FROM o.sector THEN 'sector' END,
           CASE WHEN n.quoteType IS DISTINCT FROM o.quoteType THEN 'quoteType' END)
       END AS changed_fields
FROM newer n FULL JOIN older o USING (ref_date, baseline_date, ticker)
WHERE changed_fields IS DISTINCT FROM ''
