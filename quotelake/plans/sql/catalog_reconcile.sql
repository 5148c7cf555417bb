SELECT dat_ano_rffc, dat_mes_rffc, dat_dia_rffc, ticker,
       CASE WHEN NOT is_registered THEN 'unregistered' WHEN NOT is_stored THEN 'orphan'
            WHEN location IS DISTINCT FROM expected_location THEN 'wrong_location' END AS problem,
       location, expected_location
FROM ({{known_partitions}})
WHERE problem IS NOT NULL
