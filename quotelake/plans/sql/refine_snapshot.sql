WITH stored AS ({{stored_rows}}),
batch AS (SELECT * FROM ({{loadable_rows}}) WHERE ref_date = DATE '2025-01-07'),
baseline AS ({{latest_registered_day}})
{{loaded_against_baseline}}
