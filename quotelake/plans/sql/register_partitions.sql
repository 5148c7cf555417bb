SELECT dat_ano_rffc, dat_mes_rffc, dat_dia_rffc, ticker,
       if(is_registered, location, expected_location) AS location,
       if(is_registered, 'existing', 'created') AS status
FROM ({{known_partitions}})
