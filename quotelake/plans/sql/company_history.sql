WITH filled AS (
    SELECT ticker, ref_date, last_value(longName IGNORE NULLS) OVER history AS company_name,
           last_value(sector IGNORE NULLS) OVER history AS sector,
           last_value(quoteType IGNORE NULLS) OVER history AS quote_type
    FROM ({{daily_quotes}})
    WINDOW history AS (PARTITION BY ticker ORDER BY ref_date)),
starts AS (
    SELECT * FROM filled
    QUALIFY [company_name, sector, quote_type] IS DISTINCT FROM
            lag([company_name, sector, quote_type]) OVER (PARTITION BY ticker ORDER BY ref_date))
SELECT ticker, (row_number() OVER versions)::INT AS version, company_name, sector, quote_type,
       ref_date AS valid_from, lead(ref_date) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY ticker ORDER BY ref_date)
