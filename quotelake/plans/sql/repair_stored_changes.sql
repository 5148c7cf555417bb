WITH merged AS (
    SELECT * REPLACE (if(isfinite(preco_mercado), preco_mercado, NULL) AS preco_mercado),
           preco_mercado AS stored_price,
           concat_ws('-', dat_ano_rffc, dat_mes_rffc, dat_dia_rffc)::DATE AS day_key,
           day_key IN (SELECT ref_date FROM ({{stored_change_audit}})) AS outdated
    FROM ({{compact_refined_table}}))
SELECT {{refined_column_list}}
FROM (SELECT * REPLACE (stored_price AS preco_mercado) FROM ({{recomputed_changes}}))
