SELECT delivery_id, pos, object_uri, event_name, size_bytes FROM ({{message_records}})
