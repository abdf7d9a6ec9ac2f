-- Per feed and header name, the yearly history and snapshot files holding it and their year range.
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
)
, yearly AS (
  SELECT f.feed_id, l.file_id, CAST(regexp_extract(regexp_extract(l.path, '([^/]*)$', 1), '([0-9]{4})\.csv$', 1) AS INTEGER) AS year
  FROM latest l JOIN feeds f
    ON CASE WHEN strpos(l.path, '/') > 0 THEN regexp_extract(l.path, '^(.*)/', 1) ELSE '' END IN (f.history_folder, f.current_folder)
  WHERE l.rn = 1 AND regexp_matches(regexp_extract(l.path, '([^/]*)$', 1), '[0-9]{4}\.csv$')
), names AS (
  SELECT DISTINCT y.feed_id, y.file_id, y.year, unnest(h.header) AS column_name
  FROM yearly y JOIN fields h USING (file_id)
)
SELECT feed_id, column_name, count(*) AS files, min(year) AS first_year, max(year) AS last_year
FROM names GROUP BY feed_id, column_name
