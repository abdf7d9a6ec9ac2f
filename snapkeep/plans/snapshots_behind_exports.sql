-- Per feed with an export: its newest export against its published 2025 snapshot.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) AS rn FROM file_listing
), manifest AS (
  SELECT file_id, path, modified_at,
         CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/', 1) ELSE '' END AS folder,
         regexp_extract(path, '([^/]*)$', 1) AS name
  FROM latest WHERE rn = 1
), drops AS (
  SELECT f.feed_id, m.file_id, m.modified_at,
         row_number() OVER (PARTITION BY f.feed_id ORDER BY m.modified_at DESC, m.path ASC) AS pick
  FROM manifest m JOIN feeds f ON m.folder = f.landing_folder
  WHERE strpos(m.name, f.report_name) > 0 AND ends_with(m.name, '.csv') AND m.modified_at IS NOT NULL
), snaps AS (
  SELECT f.feed_id, m.file_id, m.modified_at
  FROM feeds f JOIN manifest m ON m.path = f.current_folder || '/' || f.snapshot_base || '_2025.csv'
)
SELECT d.feed_id, d.file_id AS drop_file_id, d.modified_at AS drop_modified_at,
       s.file_id AS snapshot_file_id, s.modified_at AS snapshot_modified_at,
       (s.file_id IS NULL OR s.modified_at IS NULL OR d.modified_at > s.modified_at) AS needs_load
FROM drops d LEFT JOIN snaps s USING (feed_id)
WHERE d.pick = 1
