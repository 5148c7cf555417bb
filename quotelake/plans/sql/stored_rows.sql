-- The stored refined rows, with their day texts as one comparable value.
SELECT *, [dat_ano_rffc, dat_mes_rffc, dat_dia_rffc] AS day_key FROM refined_quotes
