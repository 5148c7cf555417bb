WITH stored AS ({{stored_rows}}),
merged AS (
    SELECT *, false AS outdated FROM stored
    UNION ALL BY NAME
    SELECT *, true AS outdated FROM ({{loadable_rows}})
    WHERE day_key > (SELECT coalesce(max(day_key), []) FROM stored))
SELECT {{refined_column_list}} FROM ({{recomputed_changes}})
