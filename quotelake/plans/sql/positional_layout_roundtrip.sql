SELECT * EXCLUDE (day_key),
       concat_ws('/', dat_ano_rffc, dat_mes_rffc, dat_dia_rffc, ticker, '') AS folder
FROM ({{stored_rows}})
QUALIFY day_key = max(day_key) OVER () AND regexp_full_match(folder, '([A-Za-z0-9]+/){4}')
