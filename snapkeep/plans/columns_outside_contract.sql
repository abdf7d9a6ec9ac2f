-- Per feed, the header positions of its newest export whose name is not a source name of its contract.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) AS rn FROM file_listing
), manifest AS (
  SELECT file_id, path, modified_at,
         CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/', 1) ELSE '' END AS folder,
         regexp_extract(path, '([^/]*)$', 1) AS name
  FROM latest WHERE rn = 1
), drops AS (
  SELECT f.feed_id, m.file_id,
         row_number() OVER (PARTITION BY f.feed_id ORDER BY m.modified_at DESC, m.path ASC) AS pick
  FROM manifest m JOIN feeds f ON m.folder = f.landing_folder
  WHERE strpos(m.name, f.report_name) > 0 AND ends_with(m.name, '.csv') AND m.modified_at IS NOT NULL
), lines AS (
  SELECT file_id, record_no,
         CASE WHEN ends_with(record, chr(13)) THEN left(record, length(record) - 1) ELSE record END AS line
  FROM export_records
), heads AS (
  SELECT file_id, count(*) - 1 AS data_rows,
         max(len(regexp_extract_all(',' || line, '(?s),("[^"]*(?:""[^"]*)*"[^,]*|"[^"]*(?:""[^"]*)*\z|[^,]*)', 1))) AS max_fields,
         regexp_replace(arg_min(line, record_no), '^' || chr(65279), '') AS header_line
  FROM lines WHERE line <> '' AND file_id IN (SELECT file_id FROM drops WHERE pick = 1) GROUP BY file_id
), parsed AS (
  SELECT file_id, data_rows, max_fields, list_transform(
           regexp_extract_all(',' || header_line, '(?s),("[^"]*(?:""[^"]*)*"[^,]*|"[^"]*(?:""[^"]*)*\z|[^,]*)', 1),
           lambda f: CASE WHEN regexp_matches(f, '(?s)^"[^"]*(?:""[^"]*)*"')
                     THEN replace(regexp_extract(f, '(?s)^"([^"]*(?:""[^"]*)*)"', 1), '""', '"')
                          || regexp_extract(f, '(?s)^"[^"]*(?:""[^"]*)*"(.*)$', 1)
                     WHEN starts_with(f, '"') THEN replace(substr(f, 2), '""', '"')
                     ELSE f END) AS header FROM heads
), judged AS (
  SELECT f.feed_id, f.contract_id, f.reject_empty, d.file_id, p.data_rows, p.max_fields, p.header,
         CASE WHEN list_contains(p.header, 'enrollment_year') THEN p.header
              ELSE list_append(p.header, 'enrollment_year') END AS stamped
  FROM feeds f
  LEFT JOIN (SELECT * FROM drops WHERE pick = 1) d USING (feed_id)
  LEFT JOIN parsed p USING (file_id)
)
SELECT h.feed_id, h.file_id, (h.i - 1)::INTEGER AS position, h.header[h.i] AS column_name
FROM (SELECT *, unnest(generate_series(1, len(header))) AS i FROM judged WHERE header IS NOT NULL) h
WHERE NOT EXISTS (
  SELECT 1 FROM column_contract c WHERE c.contract_id = h.contract_id AND c.source_name = h.header[h.i]
)
