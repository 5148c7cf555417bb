-- The rows of "quotes" as an empty table would hold them after loading every date in order.
WITH refined AS ({{refined_columns}}),
dates AS (
    SELECT ref_date, lag(ref_date) OVER (ORDER BY ref_date) AS baseline_date
    FROM (SELECT DISTINCT ref_date FROM refined))
SELECT r.*, r.preco_mercado - b.preco_mercado AS difference,
       if(NOT isnan(difference), difference, 0) AS delta_variacao_dia_anterior
FROM refined r
JOIN dates d ON d.ref_date = r.ref_date
LEFT JOIN refined b ON b.ticker = r.ticker AND b.ref_date = d.baseline_date
