nome_completo, setor, capitalizao_mercado, tipo_acao, preco_mercado, abertura, minimo_dia,
maximo_dia, delta_variacao_dia_anterior, delta_variacao_do_dia,
dat_ano_rffc, dat_mes_rffc, dat_dia_rffc, ticker
