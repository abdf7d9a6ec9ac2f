-- Status of every rename pair, first that applies: overridden, no_op, absent, collision, swap, chain, ok.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) AS rn FROM file_listing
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
  SELECT file_id, CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/', 1) ELSE '' END AS folder,
         regexp_extract(path, '([^/]*)$', 1) AS name
  FROM latest WHERE rn = 1
), names AS (
  SELECT DISTINCT h.file_id, unnest(h.header) AS column_name
  FROM feeds f JOIN placed p ON p.folder = f.history_folder AND ends_with(p.name, '.csv')
  JOIN fields h ON h.file_id = p.file_id
), pairs AS (
  SELECT DISTINCT request_id, pair_no, old_name, new_name FROM rename_requests
), marked AS (
  SELECT *, pair_no < max(pair_no) OVER (PARTITION BY request_id, old_name) AS overridden FROM pairs
), live AS (
  SELECT * FROM marked WHERE NOT overridden
)
SELECT p.request_id, p.pair_no::INTEGER AS pair_no, p.old_name, p.new_name,
  CASE
    WHEN p.overridden THEN 'overridden'
    WHEN p.new_name = p.old_name THEN 'no_op'
    WHEN NOT EXISTS (SELECT 1 FROM names n WHERE n.column_name = p.old_name) THEN 'absent'
    WHEN EXISTS (SELECT 1 FROM live o WHERE o.request_id = p.request_id AND o.pair_no <> p.pair_no
                 AND o.new_name = p.new_name)
      OR (EXISTS (SELECT 1 FROM names a JOIN names b ON a.file_id = b.file_id
                  WHERE a.column_name = p.old_name AND b.column_name = p.new_name)
          AND NOT EXISTS (SELECT 1 FROM pairs q WHERE q.request_id = p.request_id AND q.old_name = p.new_name))
      THEN 'collision'
    WHEN EXISTS (SELECT 1 FROM live o WHERE o.request_id = p.request_id AND o.pair_no <> p.pair_no
                 AND o.old_name = p.new_name AND o.new_name = p.old_name) THEN 'swap'
    WHEN EXISTS (SELECT 1 FROM live o WHERE o.request_id = p.request_id AND o.pair_no <> p.pair_no
                 AND o.old_name = p.new_name) THEN 'chain'
    ELSE 'ok'
  END AS status
FROM marked p
