-- Stored files modified strictly before 2025-07-15 00:00 UTC minus 60 days.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) AS rn FROM file_listing
)
SELECT file_id, path, modified_at
FROM latest
WHERE rn = 1 AND modified_at < TIMESTAMPTZ '2025-07-15 00:00:00+00' - INTERVAL 60 DAY
