WITH steps AS (
    SELECT *, price - lag(price) OVER (PARTITION BY ticker ORDER BY ref_date) AS step
    FROM ({{daily_prices}})),
histories AS (
    SELECT ticker, ref_date, price, list(price) OVER history AS prices,
           (list(greatest(step, 0)) OVER history)[2:] AS gains,
           (list(greatest(-step, 0)) OVER history)[2:] AS losses
    FROM steps WINDOW history AS (PARTITION BY ticker ORDER BY ref_date)),
averages AS (
    SELECT ticker, ref_date, price,
           list_reduce(prices, lambda mean, x: mean + 2 / 13 * (x - mean)) AS ema_12,
           list_reduce(prices, lambda mean, x: mean + 2 / 27 * (x - mean)) AS ema_26,
           list_reduce(nullif(gains, []), lambda mean, x: mean + (x - mean) / 14) AS gain,
           list_reduce(nullif(losses, []), lambda mean, x: mean + (x - mean) / 14) AS loss
    FROM histories)
SELECT * EXCLUDE (gain, loss), 100 * gain / nullif(gain + loss, 0) AS rsi_14 FROM averages
