-- Every top-level attribute of every payload, with its JSON value.
SELECT reply_id, run_id, symbol, (generate_subscripts(names, 1) - 1)::INT AS pos,
       unnest(names) AS attribute, unnest(json_values) AS json_value
FROM (SELECT *, json_keys(body) AS names, json_extract(body, '$.*') AS json_values
      FROM ({{object_replies}}))
