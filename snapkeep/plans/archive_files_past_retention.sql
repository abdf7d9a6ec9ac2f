-- Per feed, archived files modified before 2025-07-15 00:00 UTC minus the feed's retention (60 days when unset).
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) AS rn FROM file_listing
), manifest AS (
  SELECT file_id, path, modified_at,
         CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/', 1) ELSE '' END AS folder
  FROM latest WHERE rn = 1
), cut AS (
  SELECT feed_id, landing_folder || '/archive' AS folder,
         TIMESTAMPTZ '2025-07-15 00:00:00+00' - to_days(coalesce(archive_max_days, 60)) AS cutoff
  FROM feeds
)
SELECT c.feed_id, m.file_id, m.path, m.modified_at, c.cutoff
FROM manifest m JOIN cut c ON m.folder = c.folder
WHERE m.modified_at < c.cutoff
