WITH landed AS (
    SELECT *, captured_at::DATE AS ref_date,
           dense_rank() OVER (ORDER BY captured_at, run_id) AS turn
    FROM ({{extract_snapshot}})),
turns AS (
    SELECT turn, lag(ref_date) OVER (ORDER BY turn) AS baseline_date
    FROM (SELECT DISTINCT turn, ref_date FROM landed))
SELECT q.ref_date, q.ticker, coalesce(q.sector, 'None') AS setor,
       q.regularMarketPrice AS preco_mercado, q.dayHigh - q.dayLow AS delta_variacao_do_dia,
       coalesce(q.regularMarketPrice - b.regularMarketPrice, 0) AS delta_variacao_dia_anterior
FROM landed q
JOIN turns t ON t.turn = q.turn
LEFT JOIN landed b ON b.ticker = q.ticker AND b.ref_date = t.baseline_date AND b.turn < q.turn
QUALIFY row_number() OVER (PARTITION BY q.ref_date, q.ticker ORDER BY q.turn DESC, b.turn DESC) = 1
