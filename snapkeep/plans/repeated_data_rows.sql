-- Data rows of '.csv' files that occur two or more times within their file, with the copy count.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) AS rn FROM file_listing
), manifest AS (
  SELECT file_id, regexp_extract(path, '([^/]*)$', 1) AS name FROM latest WHERE rn = 1
), lines AS (
  SELECT file_id, record_no,
         CASE WHEN ends_with(record, chr(13)) THEN left(record, length(record) - 1) ELSE record END AS line
  FROM export_records
), data AS (
  SELECT file_id, record_no, line FROM lines WHERE line <> ''
), heads AS (
  SELECT file_id, min(record_no) AS header_no FROM data GROUP BY file_id
)
SELECT d.file_id, d.line AS record, count(*)::BIGINT AS copies
FROM data d JOIN heads h USING (file_id) JOIN manifest m USING (file_id)
WHERE d.record_no > h.header_no AND ends_with(m.name, '.csv')
GROUP BY d.file_id, d.line
HAVING count(*) >= 2
