WITH stored AS ({{dated_stored_rows}}),
dates AS (
    SELECT ref_date, lag(ref_date) OVER (ORDER BY ref_date) AS baseline_date
    FROM (SELECT DISTINCT ref_date FROM stored))
SELECT s.ref_date, s.ticker, d.baseline_date, s.delta_variacao_dia_anterior AS stored_change,
       CASE WHEN isfinite(s.preco_mercado) AND isfinite(b.preco_mercado)
            THEN s.preco_mercado - b.preco_mercado ELSE 0 END AS expected_change
FROM stored s
JOIN dates d ON d.ref_date = s.ref_date
LEFT JOIN stored b ON b.ticker = s.ticker AND b.ref_date = d.baseline_date
WHERE NOT isfinite(stored_change) OR abs(stored_change - expected_change) > 0.000001
