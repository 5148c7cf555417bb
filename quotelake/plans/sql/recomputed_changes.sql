-- The rows of "merged", with the change of each "outdated" one taken against the preceding day.
WITH days AS (
    SELECT day_key, lag(day_key) OVER (ORDER BY day_key) AS baseline_key
    FROM (SELECT DISTINCT day_key FROM merged))
SELECT m.* REPLACE (
    CASE WHEN m.outdated IS NOT TRUE THEN m.delta_variacao_dia_anterior
         WHEN NOT isnan(m.preco_mercado - b.preco_mercado) THEN m.preco_mercado - b.preco_mercado
         ELSE 0 END AS delta_variacao_dia_anterior)
FROM merged m
JOIN days d ON d.day_key = m.day_key
LEFT JOIN merged b ON b.ticker = m.ticker AND b.day_key = d.baseline_key
