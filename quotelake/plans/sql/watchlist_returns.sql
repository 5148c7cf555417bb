WITH lists AS (
    SELECT *, count(*) OVER (PARTITION BY list_id) AS members
    FROM (SELECT DISTINCT list_id, replace(ticker, '.SA', '') AS ticker
          FROM symbols WHERE ticker IS NOT NULL)),
days AS (
    SELECT list_id, ref_date, members, count(*) AS members_with_return,
           avg(daily_return) AS mean_return,
           first(ticker ORDER BY daily_return DESC, ticker) AS best_ticker
    FROM lists JOIN ({{daily_returns}}) USING (ticker) GROUP BY ALL)
SELECT *, product(1 + mean_return) OVER (PARTITION BY list_id ORDER BY ref_date) AS growth FROM days
