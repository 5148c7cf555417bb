-- Each ticker's last capture of each date, with its price if that is usable.
SELECT *, captured_at::DATE AS ref_date,
       CASE WHEN isfinite(regularMarketPrice) AND regularMarketPrice > 0
            THEN regularMarketPrice END AS price,
       CASE WHEN isfinite(marketCap) AND marketCap > 0 THEN marketCap END AS market_cap
FROM raw_quotes
QUALIFY row_number() OVER (
    PARTITION BY ticker, captured_at::DATE ORDER BY captured_at DESC, file_id DESC) = 1
