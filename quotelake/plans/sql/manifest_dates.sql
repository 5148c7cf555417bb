WITH parts AS (
    SELECT file_id, string_split(replace(uri, 's3://', ''), '/') AS address,
           landed_at::DATE AS auto_date, string_split(uri, '/') AS segments,
           string_split(list_filter(segments, lambda s: s LIKE 'year=%')[1], '=')[2] AS path_year,
           string_split(list_filter(segments, lambda s: s LIKE 'month=%')[1], '=')[2] AS path_month,
           string_split(list_filter(segments, lambda s: s LIKE 'day=%')[1], '=')[2] AS path_day,
           path_year || '-' || path_month || '-' || path_day AS day_text
    FROM landed_files)
SELECT file_id, address[1] AS bucket,
       CASE WHEN len(address) > 1 THEN array_to_string(address[2:], '/') END AS object_key,
       path_year, path_month, path_day,
       CASE WHEN regexp_full_match(day_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_cast(day_text AS DATE) END AS path_date,
       auto_date,
       CASE WHEN day_text IS NULL THEN 'missing' WHEN path_date IS NULL THEN 'invalid'
            WHEN path_date <> auto_date THEN 'differs' ELSE 'same' END AS status
FROM parts
