SELECT ticker, ref_date, daily_return, min(ref_date) OVER recent AS window_start,
       stddev_samp(daily_return) OVER recent * sqrt(252) AS volatility,
       min(daily_return) OVER recent AS worst_return
FROM ({{daily_returns}})
WINDOW recent AS (PARTITION BY ticker ORDER BY ref_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
QUALIFY count(*) OVER recent = 20
