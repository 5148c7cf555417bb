SELECT run_id, count(*) AS requested, count(*) FILTER (status = 'ok') AS obtained,
       count(*) FILTER (status = 'empty') AS empty, count(*) FILTER (status = 'failed') AS failed,
       sum(attempts)::BIGINT AS calls, count(*) FILTER (status = 'ok' AND attempts > 1) AS rescued
FROM ({{fetch_with_retry}}) GROUP BY run_id
