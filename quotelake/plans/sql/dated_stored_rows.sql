-- The stored rows whose day texts name a real date; of two spellings, the padded one.
SELECT * FROM (
    SELECT *, concat_ws('-', dat_ano_rffc, dat_mes_rffc, dat_dia_rffc) AS day_text,
           try_cast(day_text AS DATE) AS ref_date
    FROM refined_quotes)
WHERE regexp_full_match(day_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND ref_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ref_date, ticker ORDER BY dat_mes_rffc, dat_dia_rffc) = 1
