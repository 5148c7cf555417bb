WITH uploads AS (
    SELECT captured_at::DATE AS ref_date, ticker,
           try_cast(regexp_extract(regularMarketPrice,
               '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS number,
           CASE WHEN isfinite(number) AND number > 0 THEN number END AS text_price
    FROM text_quotes WHERE ticker IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ref_date, ticker ORDER BY captured_at DESC, file_id DESC, row_no DESC) = 1)
SELECT ref_date, ticker, price AS raw_price, text_price, text_price / price - 1 AS gap,
       CASE WHEN price IS NOT NULL AND text_price IS NULL THEN 'only_raw'
            WHEN price IS NULL AND text_price IS NOT NULL THEN 'only_text'
            WHEN abs(gap) > 0.01 THEN 'differs' END AS finding
FROM ({{daily_quotes}}) FULL JOIN uploads USING (ref_date, ticker)
WHERE finding IS NOT NULL
  AND ref_date IN (SELECT captured_at::DATE FROM raw_quotes
                   INTERSECT SELECT captured_at::DATE FROM text_quotes)
