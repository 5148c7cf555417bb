SELECT file_id, uri, min(ref_date) AS ref_date, count(*) AS daily_quotes
FROM ({{daily_quotes}})
LEFT JOIN landed_files USING (file_id)
ANTI JOIN (FROM ({{message_records}}) WHERE pos = 0)
    ON object_uri = uri AND received_at >= landed_at
GROUP BY file_id, uri
