-- Every file directly in a landing folder, with the archive path it is moved to.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) AS rn FROM file_listing
), manifest AS (
  SELECT file_id, path,
         CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/', 1) ELSE '' END AS folder,
         regexp_extract(path, '([^/]*)$', 1) AS name
  FROM latest WHERE rn = 1
)
SELECT f.feed_id, m.file_id, m.path AS from_path, f.landing_folder || '/archive/' || m.name AS to_path
FROM manifest m JOIN feeds f ON m.folder = f.landing_folder
