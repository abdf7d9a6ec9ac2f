-- Matching landing exports with no data rows, and whether the feed rejects empty exports.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) AS rn FROM file_listing
), manifest AS (
  SELECT file_id, path,
         CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/', 1) ELSE '' END AS folder,
         regexp_extract(path, '([^/]*)$', 1) AS name
  FROM latest WHERE rn = 1
), lines AS (
  SELECT file_id, CASE WHEN ends_with(record, chr(13)) THEN left(record, length(record) - 1) ELSE record END AS line
  FROM export_records
), counts AS (
  SELECT file_id, count(*) - 1 AS data_rows FROM lines WHERE line <> '' GROUP BY file_id
)
SELECT f.feed_id, m.file_id, m.path, f.reject_empty AS fails
FROM manifest m JOIN feeds f ON m.folder = f.landing_folder
LEFT JOIN counts c ON c.file_id = m.file_id
WHERE strpos(m.name, f.report_name) > 0 AND ends_with(m.name, '.csv') AND coalesce(c.data_rows, 0) = 0
