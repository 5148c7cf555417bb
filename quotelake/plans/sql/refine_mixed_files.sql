WITH quotes AS (
    SELECT *, captured_at::DATE AS ref_date
    FROM (SELECT *, 'typed' AS source FROM raw_quotes
          UNION ALL BY NAME
          SELECT *, 'text' AS source FROM ({{typed_uploads}}))
    QUALIFY row_number() OVER (
        PARTITION BY ref_date, ticker
        ORDER BY captured_at DESC, file_id DESC, source = 'text', row_no DESC) = 1)
SELECT ref_date, ticker, source, setor, capitalizao_mercado, preco_mercado, delta_variacao_do_dia,
       delta_variacao_dia_anterior
FROM ({{refined_from_scratch}})
