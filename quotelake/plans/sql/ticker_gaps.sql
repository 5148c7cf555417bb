WITH seen AS (
    SELECT ticker, last_seen,
           lead(last_seen) OVER (PARTITION BY ticker ORDER BY last_seen) AS back_on
    FROM (SELECT DISTINCT ticker, captured_at::DATE AS last_seen FROM raw_quotes))
SELECT ticker, min(ref_date) AS gap_start, max(ref_date) AS gap_end, count(*) AS snapshots_missed,
       last_seen, back_on
FROM seen
JOIN ({{snapshot_calendar}})
  ON ref_date > last_seen AND ref_date < coalesce(back_on, 'infinity'::DATE)
GROUP BY ticker, last_seen, back_on
