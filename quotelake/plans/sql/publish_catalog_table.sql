SELECT nome_completo, setor, capitalizao_mercado, NULL::VARCHAR AS volume, tipo_acao, preco_mercado,
       abertura, minimo_dia, maximo_dia, delta_variacao_do_dia, delta_variacao_dia_anterior,
       dat_ano_rffc, dat_mes_rffc, dat_dia_rffc, ticker
FROM refined_quotes
SEMI JOIN catalog_partitions USING (dat_ano_rffc, dat_mes_rffc, dat_dia_rffc, ticker)
