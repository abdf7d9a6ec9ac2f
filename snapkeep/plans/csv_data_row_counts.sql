-- Data rows (non-blank records after the first non-blank one) of every '.csv' file in the manifest.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) AS rn FROM file_listing
), manifest AS (
  SELECT file_id, path, regexp_extract(path, '([^/]*)$', 1) AS name FROM latest WHERE rn = 1
), lines AS (
  SELECT file_id, CASE WHEN ends_with(record, chr(13)) THEN left(record, length(record) - 1) ELSE record END AS line
  FROM export_records
), counts AS (
  SELECT file_id, count(*) - 1 AS data_rows FROM lines WHERE line <> '' GROUP BY file_id
)
SELECT m.file_id, m.path, coalesce(c.data_rows, 0)::BIGINT AS data_rows
FROM manifest m LEFT JOIN counts c USING (file_id)
WHERE ends_with(m.name, '.csv')
