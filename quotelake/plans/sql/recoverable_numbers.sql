WITH cells AS (
    SELECT DISTINCT file_id, row_no, ticker,
           unnest(['marketCap', 'regularMarketPrice', 'open', 'dayLow', 'dayHigh']) AS column_name,
           unnest([marketCap, regularMarketPrice, open, dayLow, dayHigh]) AS text
    FROM text_quotes)
SELECT *, CASE
    WHEN regexp_full_match(text, ' *(R\$ *)?[+-]?(\d+|\d{1,3}(\.\d{3})+),\d+ *')
        THEN replace(regexp_replace(text, '[R$ .]', '', 'g'), ',', '.')
    WHEN regexp_full_match(text, ' *R\$ *[+-]?\d{1,3}\.\d{3} *') THEN NULL
    WHEN regexp_full_match(text, ' *R\$ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN regexp_replace(text, '[R$ ]', '', 'g')
    END::DOUBLE AS value
FROM cells WHERE value IS NOT NULL
