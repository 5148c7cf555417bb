SELECT reply_id, symbol, pos, attribute, json_value ->> '$' AS value FROM ({{payload_attributes}})
