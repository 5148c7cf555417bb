WITH months AS (
    SELECT ticker, date_trunc('month', ref_date)::DATE AS month_start,
           last(price ORDER BY ref_date) AS price
    FROM ({{daily_prices}}) GROUP BY ALL),
returns AS (
    SELECT m.ticker, m.month_start, m.price / b.price - 1 AS month_return
    FROM months m
    JOIN months b ON b.ticker = m.ticker AND b.month_start = m.month_start - INTERVAL 1 MONTH),
ranked AS (
    SELECT r.month_start, r.month_return, b.month_return AS past_return,
           row_number() OVER (PARTITION BY r.month_start ORDER BY b.month_return, r.ticker) - 1
               AS place,
           count(*) OVER (PARTITION BY r.month_start) AS n
    FROM returns r
    JOIN returns b ON b.ticker = r.ticker AND b.month_start = r.month_start - INTERVAL 1 MONTH)
SELECT month_start, (5 * place // n + 1)::INT AS quintile, count(*) AS tickers,
       median(past_return) AS median_past_return, median(month_return) AS median_return
FROM ranked GROUP BY ALL
