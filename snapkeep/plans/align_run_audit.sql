-- Per history file of a feed the align run accepts: rows and columns before and after aligning to the 2025 snapshot.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) AS rn FROM file_listing
), manifest AS (
  SELECT file_id, path, regexp_extract(path, '([^/]*)$', 1) AS name FROM latest WHERE rn = 1
), lines AS (
  SELECT file_id, record_no,
         CASE WHEN ends_with(record, chr(13)) THEN left(record, length(record) - 1) ELSE record END AS line
  FROM export_records
), heads AS (
  SELECT file_id, count(*) - 1 AS data_rows,
         max(len(regexp_extract_all(',' || line, '(?s),("[^"]*(?:""[^"]*)*"[^,]*|"[^"]*(?:""[^"]*)*\z|[^,]*)', 1))) AS max_fields,
         regexp_replace(arg_min(line, record_no), '^' || chr(65279), '') AS header_line
  FROM lines WHERE line <> '' GROUP BY file_id
), fields AS (
  SELECT file_id, data_rows, max_fields,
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
), snapshot AS (
  SELECT f.feed_id, h.header
  FROM feeds f JOIN placed p ON p.path = f.current_folder || '/' || f.snapshot_base || '_2025.csv'
  JOIN fields h ON h.file_id = p.file_id
), datasets AS (
  SELECT f.feed_id, p.file_id, p.path, h.header, h.data_rows, h.max_fields
  FROM feeds f JOIN placed p ON p.folder = f.history_folder AND ends_with(p.name, '.csv')
  LEFT JOIN fields h ON h.file_id = p.file_id
), accepted AS (
  SELECT feed_id, header AS target FROM snapshot
  WHERE list_contains(header, 'enrollment_year')
    AND feed_id NOT IN (SELECT feed_id FROM datasets
                        WHERE header IS NOT NULL
                          AND (list_contains(header, '') OR len(list_distinct(header)) < len(header)
                               OR max_fields > len(header)))
), audited AS (
  SELECT d.feed_id, d.file_id, d.path, coalesce(d.header, []::VARCHAR[]) AS header, a.target,
         coalesce(d.data_rows, 0) AS data_rows
  FROM datasets d JOIN accepted a USING (feed_id)
), written AS (
  SELECT l.file_id, count(*) AS rows_after
  FROM lines l JOIN (SELECT file_id, min(record_no) AS header_no FROM lines WHERE line <> '' GROUP BY file_id) h
       USING (file_id)
  WHERE l.line <> '' AND l.record_no > h.header_no
  GROUP BY l.file_id
)
SELECT a.feed_id, a.file_id, a.path, a.data_rows::BIGINT AS rows_before,
       coalesce(w.rows_after, 0)::BIGINT AS rows_after,
       len(a.header)::INTEGER AS columns_before, len(a.target)::INTEGER AS columns_after,
       len(list_filter(a.target, lambda n: NOT list_contains(a.header, n)))::INTEGER AS added,
       len(list_distinct(list_filter(a.header, lambda n: NOT list_contains(a.target, n))))::INTEGER AS dropped
FROM audited a LEFT JOIN written w USING (file_id)
