WITH quotes AS ({{daily_quotes}})
SELECT {{refined_column_list}} FROM ({{refined_from_scratch}})
