-- Per feed, files in its landing folder as of 2025-06-01 00:00 UTC and whether the newest is 30 s old.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) AS rn
  FROM file_listing WHERE listed_at <= TIMESTAMPTZ '2025-06-01 00:00:00+00'
), state AS (
  SELECT file_id, modified_at,
         CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/', 1) ELSE '' END AS folder
  FROM latest WHERE rn = 1
), per_feed AS (
  SELECT f.feed_id, count(s.file_id) AS files, max(s.modified_at) AS newest_modified_at
  FROM feeds f LEFT JOIN state s ON s.folder = f.landing_folder
  GROUP BY f.feed_id
)
SELECT feed_id, files, newest_modified_at,
       coalesce(files >= 1 AND newest_modified_at <= TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 30 SECOND, false) AS ready
FROM per_feed
