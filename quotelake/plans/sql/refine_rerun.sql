WITH stored AS ({{stored_rows}}),
batch AS (SELECT * FROM ({{loadable_rows}}) WHERE ref_date = DATE '2025-01-04'),
baseline AS (SELECT max(day_key) AS day_key FROM stored)
{{loaded_against_baseline}}
