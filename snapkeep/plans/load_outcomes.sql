-- Per feed: its newest export, whether loading it as the 2025 snapshot succeeds and otherwise why.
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
), renamed AS (
  SELECT DISTINCT j.feed_id, coalesce(c.published_name, s.name) AS name
  FROM (SELECT feed_id, contract_id, unnest(stamped) AS name FROM judged WHERE header IS NOT NULL) s
  JOIN judged j USING (feed_id)
  LEFT JOIN column_contract c ON c.contract_id = s.contract_id AND c.source_name = s.name
), missing AS (
  SELECT j.feed_id, count(*) AS missing
  FROM judged j JOIN column_contract c ON c.contract_id = j.contract_id
  WHERE j.header IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM renamed r WHERE r.feed_id = j.feed_id AND r.name = c.published_name)
  GROUP BY j.feed_id
)
SELECT j.feed_id, j.file_id,
       CASE WHEN j.file_id IS NULL THEN 'no_file'
            WHEN j.header IS NULL OR list_contains(j.header, '') OR len(list_distinct(j.header)) < len(j.header) THEN 'bad_header'
            WHEN j.max_fields > len(j.header) THEN 'long_row'
            WHEN coalesce(m.missing, 0) > 0 THEN 'missing_columns'
            WHEN j.data_rows = 0 AND j.reject_empty THEN 'empty'
            ELSE 'loaded' END AS outcome,
       CASE WHEN j.file_id IS NULL THEN NULL ELSE coalesce(j.data_rows, 0) END::BIGINT AS data_rows,
       CASE WHEN j.file_id IS NOT NULL AND j.header IS NOT NULL
                 AND NOT (list_contains(j.header, '') OR len(list_distinct(j.header)) < len(j.header))
                 AND NOT (j.max_fields > len(j.header))
            THEN coalesce(m.missing, 0) ELSE 0 END::INTEGER AS missing
FROM judged j LEFT JOIN missing m USING (feed_id)
