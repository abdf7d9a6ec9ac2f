-- Data rows of '.csv' files whose field count (quotes resolved) differs from their header's.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) AS rn FROM file_listing
), manifest AS (
  SELECT file_id, regexp_extract(path, '([^/]*)$', 1) AS name FROM latest WHERE rn = 1
), lines AS (
  SELECT file_id, record_no,
         CASE WHEN ends_with(record, chr(13)) THEN left(record, length(record) - 1) ELSE record END AS line
  FROM export_records
), widths AS (
  SELECT file_id, record_no,
         len(regexp_extract_all(',' || line, '(?s),("[^"]*(?:""[^"]*)*"[^,]*|"[^"]*(?:""[^"]*)*\z|[^,]*)', 1)) AS fields
  FROM lines WHERE line <> ''
), heads AS (
  SELECT file_id, min(record_no) AS header_no, arg_min(fields, record_no) AS header_fields
  FROM widths GROUP BY file_id
)
SELECT w.file_id, w.record_no, w.fields::INTEGER AS fields, h.header_fields::INTEGER AS header_fields
FROM widths w JOIN heads h USING (file_id) JOIN manifest m USING (file_id)
WHERE w.record_no > h.header_no AND w.fields <> h.header_fields AND ends_with(m.name, '.csv')
