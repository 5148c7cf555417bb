SELECT file_id, captured_at,
       strftime(captured_at, 'year=%Y/month=%m/day=%d/tickers_data_%Y%m%d_%H%M%S.parquet')
           AS expected_path,
       tickers, uri, coalesce(ends_with(uri, '/' || expected_path), false) AS in_place
FROM (SELECT file_id, captured_at, count(DISTINCT ticker) AS tickers FROM raw_quotes GROUP BY ALL)
LEFT JOIN landed_files USING (file_id)
