-- Per feed, the newest matching export in its landing folder (ties to the smaller path).
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) AS rn FROM file_listing
), manifest AS (
  SELECT file_id, path, modified_at, size_bytes,
         CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/', 1) ELSE '' END AS folder,
         regexp_extract(path, '([^/]*)$', 1) AS name
  FROM latest WHERE rn = 1
), drops AS (
  SELECT f.feed_id, m.file_id, m.path, m.modified_at, m.size_bytes,
         row_number() OVER (PARTITION BY f.feed_id ORDER BY m.modified_at DESC, m.path ASC) AS pick
  FROM manifest m JOIN feeds f ON m.folder = f.landing_folder
  WHERE strpos(m.name, f.report_name) > 0 AND ends_with(m.name, '.csv') AND m.modified_at IS NOT NULL
)
SELECT feed_id, file_id, path, modified_at, size_bytes FROM drops WHERE pick = 1
