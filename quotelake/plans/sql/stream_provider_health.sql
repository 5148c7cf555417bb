SELECT date_trunc('minute', received_at) - to_minutes(back) AS window_start, count(*) AS replies,
       count(*) FILTER (json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT') AS failures,
       count(*) FILTER (starts_with(error, '429')) AS throttled, failures / replies AS failure_rate
FROM (SELECT *, unnest(range(5)) AS back FROM provider_replies)
GROUP BY window_start
