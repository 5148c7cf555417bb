SELECT dat_ano_rffc, dat_mes_rffc, dat_dia_rffc, ticker, preco_mercado,
       c.ticker IS NOT NULL AS registered
FROM ({{stored_rows}})
SEMI JOIN ({{latest_registered_day}}) USING (day_key)
LEFT JOIN catalog_partitions c USING (dat_ano_rffc, dat_mes_rffc, dat_dia_rffc, ticker)
