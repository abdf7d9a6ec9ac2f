-- Per feed, the export files directly in its landing folder whose names match its report name.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) AS rn FROM file_listing
), manifest AS (
  SELECT file_id, path, modified_at,
         CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/', 1) ELSE '' END AS folder,
         regexp_extract(path, '([^/]*)$', 1) AS name
  FROM latest WHERE rn = 1
)
SELECT f.feed_id, m.file_id, m.path, m.modified_at
FROM manifest m JOIN feeds f ON m.folder = f.landing_folder
WHERE strpos(m.name, f.report_name) > 0 AND ends_with(m.name, '.csv')
