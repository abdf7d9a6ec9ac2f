-- Per feed and location (landing, archive, current, history): files, bytes and newest modification time.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) AS rn FROM file_listing
), manifest AS (
  SELECT file_id, size_bytes, modified_at,
         CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/', 1) ELSE '' END AS folder
  FROM latest WHERE rn = 1
), places AS (
  SELECT feed_id, 'landing' AS location, landing_folder AS folder FROM feeds
  UNION ALL SELECT feed_id, 'archive', landing_folder || '/archive' FROM feeds
  UNION ALL SELECT feed_id, 'current', current_folder FROM feeds
  UNION ALL SELECT feed_id, 'history', history_folder FROM feeds
)
SELECT p.feed_id, p.location, count(*) AS files, coalesce(sum(m.size_bytes), 0)::BIGINT AS bytes,
       max(m.modified_at) AS newest_modified_at
FROM manifest m JOIN places p ON m.folder = p.folder
GROUP BY p.feed_id, p.location
