-- Every complete partition that is stored or registered, with the location that it should have.
SELECT dat_ano_rffc, dat_mes_rffc, dat_dia_rffc, ticker, location,
       r.ticker IS NOT NULL AS is_stored, c.ticker IS NOT NULL AS is_registered,
       's3://quotes-refined.example/daily/' || dat_ano_rffc || '/' || dat_mes_rffc || '/'
           || dat_dia_rffc || '/' || ticker || '/' AS expected_location
FROM refined_quotes r
FULL JOIN catalog_partitions c USING (dat_ano_rffc, dat_mes_rffc, dat_dia_rffc, ticker)
WHERE expected_location IS NOT NULL
