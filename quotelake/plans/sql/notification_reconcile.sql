WITH counts AS (
    SELECT uri, coalesce(l.n, 0) AS landings, coalesce(m.n, 0) AS mentions,
           coalesce(m.firsts, 0) AS triggers
    FROM (SELECT uri, count(*) AS n FROM landed_files GROUP BY uri) l
    FULL JOIN (SELECT object_uri AS uri, count(*) AS n, count(*) FILTER (pos = 0) AS firsts
               FROM ({{message_records}}) WHERE object_uri IS NOT NULL GROUP BY ALL) m USING (uri))
SELECT *, CASE WHEN landings = 0 THEN 'unknown_object' WHEN mentions = 0 THEN 'never_announced'
               WHEN triggers = 0 THEN 'skipped_record' WHEN triggers < landings THEN 'too_few_runs'
               WHEN triggers > landings THEN 'too_many_runs' END AS problem
FROM counts WHERE problem IS NOT NULL
