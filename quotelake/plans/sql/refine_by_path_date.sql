WITH quotes AS (
    SELECT q.*, f.path_date AS ref_date
    FROM raw_quotes q JOIN ({{manifest_dates}}) f USING (file_id)
    WHERE f.path_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY f.path_date, ticker ORDER BY captured_at DESC, file_id DESC) = 1)
SELECT ref_date, ticker, file_id, preco_mercado, delta_variacao_do_dia, delta_variacao_dia_anterior
FROM ({{refined_from_scratch}})
