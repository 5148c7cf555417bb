-- Every record of every message. DuckDB refuses to decode bytes that are not UTF-8, so each escape
-- outside a well-formed sequence is first replaced by that of U+FFFD.
WITH records AS (
    SELECT delivery_id, received_at, unnest(list) AS record, generate_subscripts(list, 1) - 1 AS pos
    FROM (SELECT *, json_extract(try_cast(body AS JSON), '$.Records[*]') AS list
          FROM notifications)),
named AS (
    SELECT *, CASE WHEN json_type(record, '$.s3.bucket.name') = 'VARCHAR'
                    AND json_type(record, '$.s3.object.key') = 'VARCHAR'
                   THEN 's3://' || (record ->> '$.s3.bucket.name') || '/'
                        || (record ->> '$.s3.object.key') END AS encoded
    FROM records)
SELECT delivery_id, received_at, pos::INT AS pos,
       array_to_string(list_transform(
           regexp_extract_all(replace(encoded, '+', ' '),
               '(?i)%[cd][0-9a-f]%[89ab][0-9a-f]|%e[0-9a-f](?:%[89ab][0-9a-f]){1,2}'
               || '|%f[0-4](?:%[89ab][0-9a-f]){1,3}|%[0-9a-f]{2}|%|[^%]+'),
           lambda piece: CASE WHEN piece LIKE '\%_%' ESCAPE '\'
                              THEN coalesce(try(url_decode(piece)), chr(65533)) ELSE piece END),
           '') AS object_uri,
       record ->> '$.eventName' AS event_name, record ->> '$.eventTime' AS event_time,
       try_cast(record ->> '$.s3.object.size' AS BIGINT) AS size_bytes
FROM named
