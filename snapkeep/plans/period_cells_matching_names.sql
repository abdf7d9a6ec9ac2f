-- Per yearly history file: whether its header has enrollment_year and how many rows carry the year of its name.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) AS rn FROM file_listing
), datasets AS (
  SELECT f.feed_id, l.file_id, regexp_extract(regexp_extract(l.path, '([^/]*)$', 1), '([0-9]{4})\.csv$', 1) AS year_text
  FROM latest l JOIN feeds f
    ON CASE WHEN strpos(l.path, '/') > 0 THEN regexp_extract(l.path, '^(.*)/', 1) ELSE '' END = f.history_folder
  WHERE l.rn = 1 AND regexp_matches(regexp_extract(l.path, '([^/]*)$', 1), '[0-9]{4}\.csv$')
), lines AS (
  SELECT file_id, record_no,
         CASE WHEN ends_with(record, chr(13)) THEN left(record, length(record) - 1) ELSE record END AS line
  FROM export_records
), heads AS (
  SELECT file_id, min(record_no) AS header_no, count(*) - 1 AS data_rows,
         regexp_replace(arg_min(line, record_no), '^' || chr(65279), '') AS header_line
  FROM lines WHERE line <> '' GROUP BY file_id
), parsed AS (
  SELECT file_id, header_no, data_rows, list_position(list_transform(
           regexp_extract_all(',' || header_line, '(?s),("[^"]*(?:""[^"]*)*"[^,]*|"[^"]*(?:""[^"]*)*\z|[^,]*)', 1),
           lambda f: CASE WHEN regexp_matches(f, '(?s)^"[^"]*(?:""[^"]*)*"')
                     THEN replace(regexp_extract(f, '(?s)^"([^"]*(?:""[^"]*)*)"', 1), '""', '"')
                          || regexp_extract(f, '(?s)^"[^"]*(?:""[^"]*)*"(.*)$', 1)
                     WHEN starts_with(f, '"') THEN replace(substr(f, 2), '""', '"')
                     ELSE f END), 'enrollment_year') AS period_idx
  FROM heads
), matching AS (
  SELECT l.file_id, count(*) AS matching_rows
  FROM lines l JOIN parsed p USING (file_id) JOIN datasets d USING (file_id)
  WHERE l.line <> '' AND l.record_no > p.header_no AND p.period_idx IS NOT NULL
    AND (list_transform(
           regexp_extract_all(',' || l.line, '(?s),("[^"]*(?:""[^"]*)*"[^,]*|"[^"]*(?:""[^"]*)*\z|[^,]*)', 1),
           lambda f: CASE WHEN regexp_matches(f, '(?s)^"[^"]*(?:""[^"]*)*"')
                     THEN replace(regexp_extract(f, '(?s)^"([^"]*(?:""[^"]*)*)"', 1), '""', '"')
                          || regexp_extract(f, '(?s)^"[^"]*(?:""[^"]*)*"(.*)$', 1)
                     WHEN starts_with(f, '"') THEN replace(substr(f, 2), '""', '"')
                     ELSE f END))[p.period_idx] = d.year_text
  GROUP BY l.file_id
)
SELECT d.feed_id, d.file_id, CAST(d.year_text AS INTEGER) AS year_in_name,
       coalesce(p.period_idx IS NOT NULL, false) AS has_period,
       coalesce(p.data_rows, 0)::BIGINT AS data_rows,
       coalesce(m.matching_rows, 0)::BIGINT AS matching_rows
FROM datasets d LEFT JOIN parsed p USING (file_id) LEFT JOIN matching m USING (file_id)
