SELECT n.delivery_id, if(r.object_uri IS NULL, 'failed', 'started') AS status, r.object_uri,
       if(r.object_uri IS NULL, NULL, 'AUTO') AS dt_ref
FROM notifications n
LEFT JOIN ({{message_records}}) r ON r.delivery_id = n.delivery_id AND r.pos = 0
