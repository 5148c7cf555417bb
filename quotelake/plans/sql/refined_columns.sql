-- The rows of "quotes", one per ref_date and ticker, with every refined column but the change.
SELECT *, coalesce(longName, 'None') AS nome_completo, coalesce(sector, 'None') AS setor,
       if(isnan(marketCap), NULL, marketCap) AS capitalizao_mercado,
       coalesce(quoteType, 'None') AS tipo_acao,
       if(isnan(regularMarketPrice), NULL, regularMarketPrice) AS preco_mercado,
       if(isnan(open), NULL, open) AS abertura,
       if(isnan(dayLow), NULL, dayLow) AS minimo_dia,
       if(isnan(dayHigh), NULL, dayHigh) AS maximo_dia,
       if(isnan(dayHigh - dayLow), NULL, dayHigh - dayLow) AS delta_variacao_do_dia,
       strftime(ref_date, '%Y') AS dat_ano_rffc, strftime(ref_date, '%m') AS dat_mes_rffc,
       strftime(ref_date, '%d') AS dat_dia_rffc
FROM quotes
