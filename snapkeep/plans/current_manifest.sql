-- One current row per stored file: the row of its latest listing pass.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) AS rn
  FROM file_listing
)
SELECT file_id, area, path,
       CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/', 1) ELSE '' END AS folder,
       regexp_extract(path, '([^/]*)$', 1) AS name,
       size_bytes, modified_at, listed_at
FROM latest
WHERE rn = 1
