-- The daily quotes that have a usable price.
SELECT * FROM ({{daily_quotes}}) WHERE price IS NOT NULL
