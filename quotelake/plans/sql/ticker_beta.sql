WITH returns AS ({{daily_returns}})
SELECT r.ticker, count(*) AS common_dates,
       nullif(regr_slope(r.daily_return, m.daily_return), 'NaN'::DOUBLE) AS beta,
       nullif(regr_intercept(r.daily_return, m.daily_return), 'NaN'::DOUBLE) AS alpha,
       nullif(corr(r.daily_return, m.daily_return), 'NaN'::DOUBLE) AS correlation
FROM returns r JOIN returns m ON m.ref_date = r.ref_date
WHERE m.ticker = 'ZESAVO11' AND r.ticker <> 'ZESAVO11'
GROUP BY r.ticker HAVING count(*) >= 20
