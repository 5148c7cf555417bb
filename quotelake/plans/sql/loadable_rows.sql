-- Every daily quote as a refined row that still lacks its change.
WITH quotes AS ({{daily_quotes}})
SELECT *, [dat_ano_rffc, dat_mes_rffc, dat_dia_rffc] AS day_key FROM ({{refined_columns}})
