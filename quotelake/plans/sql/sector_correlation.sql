WITH means AS (
    SELECT sector, ref_date, avg(daily_return) AS mean_return
    FROM ({{daily_returns}}) WHERE sector IS NOT NULL GROUP BY ALL)
SELECT a.sector AS sector_a, b.sector AS sector_b, count(*) AS common_dates,
       nullif(corr(a.mean_return, b.mean_return), 'NaN'::DOUBLE) AS correlation
FROM means a JOIN means b ON a.ref_date = b.ref_date AND a.sector < b.sector
GROUP BY ALL HAVING count(*) >= 20
