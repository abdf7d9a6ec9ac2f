-- For every ingest run, the newest matching export in the listing as of its start, and its snapshot path.
WITH runs AS (
  SELECT * FROM job_runs WHERE mode IN ('ingest', 'ingest_refresh', 'ingest_model_refresh')
), states AS (
  SELECT r.run_id, l.file_id, l.path, l.modified_at,
         row_number() OVER (PARTITION BY r.run_id, l.file_id ORDER BY l.listed_at DESC) AS rn
  FROM runs r JOIN file_listing l ON l.listed_at <= r.requested_at
), candidates AS (
  SELECT s.run_id, s.file_id, s.path, s.modified_at,
         row_number() OVER (PARTITION BY s.run_id ORDER BY s.modified_at DESC, s.path ASC) AS pick
  FROM states s JOIN runs r USING (run_id) JOIN feeds f ON f.feed_id = r.feed_id
  WHERE s.rn = 1
    AND CASE WHEN strpos(s.path, '/') > 0 THEN regexp_extract(s.path, '^(.*)/', 1) ELSE '' END = f.landing_folder
    AND strpos(regexp_extract(s.path, '([^/]*)$', 1), f.report_name) > 0
    AND ends_with(s.path, '.csv') AND s.modified_at IS NOT NULL
)
SELECT r.run_id, r.feed_id, c.file_id, c.path,
       f.current_folder || '/' || f.snapshot_base || '_' || r.school_year || '.csv' AS snapshot_path
FROM runs r JOIN feeds f ON f.feed_id = r.feed_id
LEFT JOIN candidates c ON c.run_id = r.run_id AND c.pick = 1
