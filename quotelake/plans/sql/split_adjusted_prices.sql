WITH compared AS (
    SELECT ticker, ref_date, price, market_cap,
           lag(price) OVER history AS old_price, lag(market_cap) OVER history AS old_cap
    FROM ({{daily_prices}}) WHERE market_cap IS NOT NULL
    WINDOW history AS (PARTITION BY ticker ORDER BY ref_date)),
judged AS (
    SELECT *, (market_cap / price) / (old_cap / old_price) AS ratio,
           greatest(price, old_price) / least(price, old_price) >= 1.8
           AND greatest(market_cap, old_cap) / least(market_cap, old_cap) <= 1.25 AS is_split
    FROM compared)
SELECT ticker, ref_date, price, is_split,
       coalesce(product(if(is_split, ratio, 1)) OVER (
           PARTITION BY ticker ORDER BY ref_date
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS factor,
       price / factor AS adjusted_price
FROM judged
