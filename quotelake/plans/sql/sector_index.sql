SELECT *,
       100 * product(1 + index_return) OVER (PARTITION BY sector ORDER BY ref_date) AS index_level
FROM (
    SELECT coalesce(baseline_sector, 'None') AS sector, ref_date, count(*) AS members,
           sum(daily_return * baseline_market_cap) / sum(baseline_market_cap) AS index_return
    FROM ({{daily_returns}}) WHERE baseline_market_cap IS NOT NULL GROUP BY ALL)
