SELECT coalesce(sector, 'None') AS sector, date_trunc('month', ref_date)::DATE AS month_start,
       count(*) AS quotes,
       quantile_cont(relative_range, 0.25) AS p25, quantile_cont(relative_range, 0.5) AS p50,
       quantile_cont(relative_range, 0.75) AS p75, quantile_cont(relative_range, 0.99) AS p99
FROM ({{daily_ranges}}) GROUP BY ALL
