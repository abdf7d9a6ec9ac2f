-- Every data cell of every loadable CSV file, under its own header, as raw text.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) AS rn FROM file_listing
), manifest AS (
  SELECT file_id, regexp_extract(path, '([^/]*)$', 1) AS name FROM latest WHERE rn = 1
), lines AS (
  SELECT file_id, record_no,
         CASE WHEN ends_with(record, chr(13)) THEN left(record, length(record) - 1) ELSE record END AS line
  FROM export_records
), heads AS (
  SELECT file_id, min(record_no) AS header_no,
         regexp_replace(arg_min(line, record_no), '^' || chr(65279), '') AS header_line
  FROM lines WHERE line <> '' GROUP BY file_id
), loadable AS (
  SELECT h.file_id, h.header_no, list_transform(
           regexp_extract_all(',' || h.header_line, '(?s),("[^"]*(?:""[^"]*)*"[^,]*|"[^"]*(?:""[^"]*)*\z|[^,]*)', 1),
           lambda f: CASE WHEN regexp_matches(f, '(?s)^"[^"]*(?:""[^"]*)*"')
                     THEN replace(regexp_extract(f, '(?s)^"([^"]*(?:""[^"]*)*)"', 1), '""', '"')
                          || regexp_extract(f, '(?s)^"[^"]*(?:""[^"]*)*"(.*)$', 1)
                     WHEN starts_with(f, '"') THEN replace(substr(f, 2), '""', '"')
                     ELSE f END) AS header
  FROM heads h JOIN manifest m USING (file_id)
  WHERE ends_with(m.name, '.csv')
), ok AS (
  SELECT * FROM loadable WHERE NOT list_contains(header, '') AND len(list_distinct(header)) = len(header)
), data AS (
  SELECT l.file_id, l.record_no, ok.header, list_transform(
           regexp_extract_all(',' || l.line, '(?s),("[^"]*(?:""[^"]*)*"[^,]*|"[^"]*(?:""[^"]*)*\z|[^,]*)', 1),
           lambda f: CASE WHEN regexp_matches(f, '(?s)^"[^"]*(?:""[^"]*)*"')
                     THEN replace(regexp_extract(f, '(?s)^"([^"]*(?:""[^"]*)*)"', 1), '""', '"')
                          || regexp_extract(f, '(?s)^"[^"]*(?:""[^"]*)*"(.*)$', 1)
                     WHEN starts_with(f, '"') THEN replace(substr(f, 2), '""', '"')
                     ELSE f END) AS fields
  FROM lines l JOIN ok USING (file_id)
  WHERE l.line <> '' AND l.record_no > ok.header_no
), cells AS (
  SELECT file_id, record_no, i - 1 AS position, header[i] AS column_name, fields[i] AS value
  FROM (SELECT *, unnest(generate_series(1, len(header))) AS i FROM data)
)
SELECT file_id, record_no, position::INTEGER AS position, column_name, value FROM cells
