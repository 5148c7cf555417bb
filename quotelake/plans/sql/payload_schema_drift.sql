WITH attributes AS (
    SELECT *, CASE json_type(json_value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                   WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                   ELSE 'number' END AS json_type
    FROM ({{payload_attributes}})),
runs AS (SELECT run_id, count(DISTINCT reply_id) AS total FROM attributes GROUP BY run_id)
SELECT run_id, attribute, json_type, count(DISTINCT reply_id) AS payloads,
       count(DISTINCT symbol) AS symbol_count, count(DISTINCT reply_id) / total AS share,
       min(run_id) OVER (PARTITION BY attribute, json_type) AS first_run_id
FROM attributes JOIN runs USING (run_id)
GROUP BY run_id, attribute, json_type, total
