WITH quotes AS (
    SELECT *, captured_at::DATE AS ref_date FROM ({{typed_uploads}})
    QUALIFY row_number() OVER (
        PARTITION BY ref_date, ticker ORDER BY captured_at DESC, file_id DESC, row_no DESC) = 1)
SELECT {{refined_column_list}} FROM ({{refined_from_scratch}})
