-- The table "stored" after the rows of "batch" are loaded against the day in "baseline".
SELECT {{refined_column_list}}
FROM (
    SELECT s.* FROM stored s ANTI JOIN batch b USING (day_key, ticker)
    UNION ALL BY NAME
    SELECT b.*, b.preco_mercado - s.preco_mercado AS difference,
           if(NOT isnan(difference), difference, 0) AS delta_variacao_dia_anterior
    FROM batch b
    LEFT JOIN (FROM stored SEMI JOIN baseline USING (day_key)) s ON s.ticker = b.ticker)
