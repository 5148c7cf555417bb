WITH windows AS (
    SELECT ticker, ref_date, price, list(price) OVER (
        PARTITION BY ticker ORDER BY ref_date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS recent
    FROM ({{daily_prices}}))
SELECT ticker, ref_date, price,
       CASE WHEN len(recent) >= 5 THEN list_avg(recent[-5:]) END AS sma_5,
       CASE WHEN len(recent) >= 20 THEN list_avg(recent[-20:]) END AS sma_20,
       CASE WHEN len(recent) >= 20 THEN list_max(recent[-20:]) END AS high_20,
       CASE WHEN len(recent) >= 20 THEN list_min(recent[-20:]) END AS low_20,
       len(recent) = 21 AND price > list_max(recent[:20]) AS new_high
FROM windows
