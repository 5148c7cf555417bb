-- The daily prices that have a sound low and high, with the range relative to the price.
SELECT *, (dayHigh - dayLow) / price AS relative_range
FROM ({{daily_prices}})
WHERE isfinite(dayLow) AND isfinite(dayHigh) AND dayLow > 0 AND dayLow <= dayHigh
