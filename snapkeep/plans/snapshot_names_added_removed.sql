-- Per feed, the names its 2025 snapshot added and removed against its 2024 snapshot.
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
), previous AS (
  SELECT f.feed_id, h.header
  FROM feeds f JOIN placed p ON p.path = f.current_folder || '/' || f.snapshot_base || '_2024.csv'
  JOIN fields h ON h.file_id = p.file_id
), pair AS (
  SELECT s.feed_id, s.header AS cur, p.header AS prev FROM snapshot s JOIN previous p USING (feed_id)
)
SELECT feed_id, 'added' AS change, (i - 1)::INTEGER AS position, cur[i] AS column_name
FROM (SELECT *, unnest(generate_series(1, len(cur))) AS i FROM pair)
WHERE NOT list_contains(prev, cur[i])
UNION ALL
SELECT feed_id, 'removed', (i - 1)::INTEGER, prev[i]
FROM (SELECT *, unnest(generate_series(1, len(prev))) AS i FROM pair)
WHERE NOT list_contains(cur, prev[i])
