-- Each feed's 2025 snapshot header as a warehouse schema: one nullable text field per name, in order.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) AS rn FROM file_listing
), manifest AS (
  SELECT file_id, path, regexp_extract(path, '([^/]*)$', 1) AS name FROM latest WHERE rn = 1
), lines AS (
  SELECT file_id, record_no,
         CASE WHEN ends_with(record, chr(13)) THEN left(record, length(record) - 1) ELSE record END AS line
  FROM export_records
), heads AS (
  SELECT file_id, regexp_replace(arg_min(line, record_no), '^' || chr(65279), '') AS header_line
  FROM lines WHERE line <> '' GROUP BY file_id
), fields AS (
  SELECT file_id,
         list_transform(
           regexp_extract_all(',' || header_line, '(?s),("[^"]*(?:""[^"]*)*"[^,]*|"[^"]*(?:""[^"]*)*\z|[^,]*)', 1),
           lambda f: CASE WHEN regexp_matches(f, '(?s)^"[^"]*(?:""[^"]*)*"')
                     THEN replace(regexp_extract(f, '(?s)^"([^"]*(?:""[^"]*)*)"', 1), '""', '"')
                          || regexp_extract(f, '(?s)^"[^"]*(?:""[^"]*)*"(.*)$', 1)
                     WHEN starts_with(f, '"') THEN replace(substr(f, 2), '""', '"')
                     ELSE f END) AS header
  FROM heads
), placed AS (
  SELECT file_id, path, CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/', 1) ELSE '' END AS folder,
         regexp_extract(path, '([^/]*)$', 1) AS name
  FROM latest WHERE rn = 1
)
SELECT s.feed_id, p.file_id,
       to_json(list_transform(h.header, lambda n: struct_pack(name := n, mode := 'NULLABLE', type := 'STRING',
                                                              description := '', fields := []::VARCHAR[])))::VARCHAR
         AS schema_json
FROM feeds s JOIN placed p ON p.path = s.current_folder || '/' || s.snapshot_base || '_2025.csv'
JOIN fields h ON h.file_id = p.file_id
