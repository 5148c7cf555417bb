-- The all-text quotes with their numbers read, and null where a text is no number.
SELECT * EXCLUDE (ticker, volume, marketCap, regularMarketPrice, open, dayLow, dayHigh),
       coalesce(ticker, 'None') AS ticker,
       try_cast(regexp_extract(
           COLUMNS('^(marketCap|regularMarketPrice|open|dayLow|dayHigh)$'),
           '(?i)^ *([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)) *$', 1) AS DOUBLE)
FROM text_quotes
