-- The distinct raw quotes that have a usable price.
SELECT DISTINCT *, regularMarketPrice AS price
FROM raw_quotes WHERE isfinite(regularMarketPrice) AND regularMarketPrice > 0
