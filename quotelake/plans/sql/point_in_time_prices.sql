WITH known AS (
    SELECT DISTINCT captured_at::DATE AS ref_date, ticker, captured_at, file_id, landed_at,
           if(isnan(regularMarketPrice), NULL, regularMarketPrice) AS price
    FROM raw_quotes JOIN landed_files USING (file_id))
SELECT ref_date, ticker, (row_number() OVER landings)::INT AS version, file_id, price,
       landed_at AS known_from, lead(landed_at) OVER landings AS known_to
FROM known q
WHERE NOT EXISTS (
    FROM known other
    WHERE other.ref_date = q.ref_date AND other.ticker = q.ticker AND other.landed_at <= q.landed_at
      AND (other.captured_at, other.file_id) > (q.captured_at, q.file_id))
WINDOW landings AS (PARTITION BY ref_date, ticker ORDER BY landed_at)
