WITH numbered AS (
    SELECT *, max(ref_date) OVER (PARTITION BY ticker) AS final_date,
           row_number() OVER (PARTITION BY ticker ORDER BY ref_date)
           - row_number() OVER (PARTITION BY ticker, price ORDER BY ref_date) AS island
    FROM ({{daily_prices}}))
SELECT ticker, min(ref_date) AS first_date, max(ref_date) AS last_date, count(*) AS quotes, price,
       coalesce(sum(volume) FILTER (volume >= 0), 0)::BIGINT AS volume,
       bool_or(ref_date = final_date) AS ongoing
FROM numbered GROUP BY ticker, price, island HAVING count(*) >= 5
