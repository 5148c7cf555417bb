SELECT * EXCLUDE (day_text, ref_date)
       REPLACE (strftime(ref_date, '%m') AS dat_mes_rffc, strftime(ref_date, '%d') AS dat_dia_rffc)
FROM ({{dated_stored_rows}})
