-- Every feed's landing and archive exports combined by column name (first-seen order), gaps and markers null.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) AS rn FROM file_listing
), manifest AS (
  SELECT file_id, path, modified_at,
         CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/', 1) ELSE '' END AS folder,
         regexp_extract(path, '([^/]*)$', 1) AS name
  FROM latest WHERE rn = 1
), exports AS (
  SELECT f.feed_id, m.file_id, m.path, m.modified_at
  FROM feeds f JOIN manifest m ON m.folder IN (f.landing_folder, f.landing_folder || '/archive')
  WHERE strpos(m.name, f.report_name) > 0 AND ends_with(m.name, '.csv')
), lines AS (
  SELECT file_id, record_no,
         CASE WHEN ends_with(record, chr(13)) THEN left(record, length(record) - 1) ELSE record END AS line
  FROM export_records WHERE file_id IN (SELECT file_id FROM exports)
), nonblank AS (
  SELECT *, record_no = min(record_no) OVER (PARTITION BY file_id) AS is_header FROM lines WHERE line <> ''
), split AS (
  SELECT file_id, record_no, list_transform(
           regexp_extract_all(',' || CASE WHEN is_header THEN regexp_replace(line, '^' || chr(65279), '') ELSE line END,
                              '(?s),("[^"]*(?:""[^"]*)*"[^,]*|"[^"]*(?:""[^"]*)*\z|[^,]*)', 1),
           lambda f: CASE WHEN regexp_matches(f, '(?s)^"[^"]*(?:""[^"]*)*"')
                     THEN replace(regexp_extract(f, '(?s)^"([^"]*(?:""[^"]*)*)"', 1), '""', '"')
                          || regexp_extract(f, '(?s)^"[^"]*(?:""[^"]*)*"(.*)$', 1)
                     WHEN starts_with(f, '"') THEN replace(substr(f, 2), '""', '"')
                     ELSE f END) AS fields
  FROM nonblank
), heads AS (
  SELECT file_id, min(record_no) AS header_no, arg_min(fields, record_no) AS header, max(len(fields)) AS max_fields
  FROM split GROUP BY file_id
), readable AS (
  SELECT e.feed_id, e.file_id, h.header_no, h.header,
         row_number() OVER (PARTITION BY e.feed_id ORDER BY e.modified_at ASC NULLS LAST, e.path ASC) AS ord
  FROM exports e JOIN heads h USING (file_id)
  WHERE NOT list_contains(h.header, '') AND len(list_distinct(h.header)) = len(h.header)
    AND h.max_fields <= len(h.header)
), seen AS (
  SELECT feed_id, column_name, min(ord * 1000000 + i) AS first_seen
  FROM (SELECT feed_id, ord, unnest(header) AS column_name, unnest(generate_series(1, len(header))) AS i FROM readable)
  GROUP BY feed_id, column_name
), columns AS (
  SELECT feed_id, column_name, row_number() OVER (PARTITION BY feed_id ORDER BY first_seen) - 1 AS position FROM seen
), data AS (
  SELECT r.feed_id, s.file_id, s.record_no, r.header, s.fields
  FROM split s JOIN readable r USING (file_id)
  WHERE s.record_no > r.header_no
), cells AS (
  SELECT d.feed_id, d.file_id, d.record_no, c.position, c.column_name,
         d.fields[coalesce(list_position(d.header, c.column_name), 0)] AS raw
  FROM data d JOIN columns c USING (feed_id)
)
SELECT feed_id, file_id, record_no, position::INTEGER AS position, column_name,
       CASE WHEN coalesce(raw IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                                  '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), true)
            THEN NULL ELSE raw END AS value
FROM cells
