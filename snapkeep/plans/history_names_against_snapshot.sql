-- Per history file, the 2025 snapshot's names it lacks and its names the snapshot lacks.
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
), snapshot AS (
  SELECT f.feed_id, h.header
  FROM feeds f JOIN placed p ON p.path = f.current_folder || '/' || f.snapshot_base || '_2025.csv'
  JOIN fields h ON h.file_id = p.file_id
), datasets AS (
  SELECT f.feed_id, p.file_id, coalesce(h.header, []::VARCHAR[]) AS header, s.header AS target
  FROM feeds f JOIN placed p ON p.folder = f.history_folder AND ends_with(p.name, '.csv')
  JOIN snapshot s ON s.feed_id = f.feed_id
  LEFT JOIN fields h ON h.file_id = p.file_id
)
SELECT feed_id, file_id, 'missing' AS kind, (i - 1)::INTEGER AS position, target[i] AS column_name
FROM (SELECT *, unnest(generate_series(1, len(target))) AS i FROM datasets)
WHERE NOT list_contains(header, target[i])
UNION ALL
SELECT feed_id, file_id, 'unexpected', (i - 1)::INTEGER, header[i]
FROM (SELECT *, unnest(generate_series(1, len(header))) AS i FROM datasets WHERE len(header) > 0)
WHERE NOT list_contains(target, header[i])
