WITH peaks AS (
    SELECT ticker, ref_date, price, max(price) OVER (PARTITION BY ticker ORDER BY ref_date) AS peak
    FROM ({{daily_prices}})),
troughs AS (
    SELECT *, price / peak - 1 AS drawdown FROM peaks
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown, ref_date) = 1)
SELECT ticker, t.drawdown AS max_drawdown,
       min(p.ref_date) FILTER (t.drawdown < 0 AND p.price = t.peak) AS peak_date,
       min(t.ref_date) FILTER (t.drawdown < 0) AS trough_date,
       min(p.ref_date) FILTER (t.drawdown < 0 AND p.ref_date > t.ref_date AND p.price >= t.peak)
           AS recovery_date
FROM troughs t JOIN peaks p USING (ticker)
GROUP BY ticker, t.drawdown
