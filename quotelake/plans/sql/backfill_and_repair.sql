WITH stored AS ({{stored_rows}}),
batch AS (SELECT * FROM ({{loadable_rows}}) WHERE ref_date = DATE '2025-01-03'),
merged AS (
    SELECT *, day_key = (SELECT min(day_key) FROM stored WHERE day_key > ['2025', '01', '03'])
              AS outdated
    FROM stored ANTI JOIN batch USING (day_key, ticker)
    UNION ALL BY NAME
    SELECT *, true AS outdated FROM batch)
SELECT {{refined_column_list}} FROM ({{recomputed_changes}})
