WITH RECURSIVE log_returns AS (
    SELECT ticker, ln(price / lag(price) OVER (PARTITION BY ticker ORDER BY ref_date)) AS x
    FROM ({{daily_prices}})),
passes AS (
    SELECT ticker, 0 AS pass_no, list(x) AS remaining
    FROM log_returns WHERE x IS NOT NULL GROUP BY ticker HAVING count(*) >= 20
    UNION ALL
    SELECT ticker, pass_no + 1,
           list_filter(remaining, lambda x: abs(x - mean) <= 3 * spread) AS inside
    FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_samp(remaining) AS spread FROM passes)
    WHERE len(inside) < len(remaining) AND spread > 0)
SELECT ticker, max(len(remaining)) AS return_count, min(len(remaining)) AS kept,
       max(pass_no) AS rounds, arg_min(list_stddev_samp(remaining), pass_no) AS raw_volatility,
       arg_max(list_stddev_samp(remaining), pass_no) AS clipped_volatility
FROM passes GROUP BY ticker
