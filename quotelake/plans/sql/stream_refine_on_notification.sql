WITH quotes AS (
    SELECT q.*, m.received_at::DATE AS ref_date
    FROM ({{message_records}}) m
    JOIN landed_files f ON f.uri = m.object_uri
    JOIN raw_quotes q ON q.file_id = f.file_id
    WHERE m.pos = 0
    QUALIFY row_number() OVER (
        PARTITION BY ref_date, q.ticker
        ORDER BY m.received_at DESC, m.delivery_id DESC, q.file_id DESC) = 1)
SELECT ref_date, ticker, file_id, preco_mercado, delta_variacao_do_dia, delta_variacao_dia_anterior
FROM ({{refined_from_scratch}})
