-- Landing-folder files with a temporary name, a changing size, zero size or a modification after listing.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) AS rn FROM file_listing
), manifest AS (
  SELECT file_id, path, size_bytes,
         CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/', 1) ELSE '' END AS folder,
         regexp_extract(path, '([^/]*)$', 1) AS name
  FROM latest WHERE rn = 1
), history AS (
  SELECT file_id, count(DISTINCT size_bytes) AS sizes, bool_or(modified_at > listed_at) AS late
  FROM file_listing GROUP BY file_id
), files AS (
  SELECT f.feed_id, m.file_id, m.path, m.name, m.size_bytes, h.sizes, h.late
  FROM manifest m JOIN feeds f ON m.folder = f.landing_folder JOIN history h USING (file_id)
)
SELECT feed_id, file_id, path, 'temporary_name' AS reason FROM files WHERE ends_with(name, '.tmp')
UNION ALL SELECT feed_id, file_id, path, 'size_changed' FROM files WHERE sizes >= 2
UNION ALL SELECT feed_id, file_id, path, 'zero_size' FROM files WHERE size_bytes = 0
UNION ALL SELECT feed_id, file_id, path, 'modified_after_listing' FROM files WHERE late
