WITH files AS (
    SELECT *, split_part(replace(uri, 's3://', ''), '/', 1) AS bucket,
           landed_at > lag(landed_at) OVER (PARTITION BY bucket ORDER BY landed_at, file_id)
                       + INTERVAL 10 MINUTE AS after_pause
    FROM landed_files),
sessions AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY bucket ORDER BY landed_at, file_id)
              AS session_no
    FROM files)
SELECT bucket, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(*) AS files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM sessions GROUP BY bucket, session_no
