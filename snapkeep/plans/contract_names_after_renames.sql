-- Contract 1's published names after every rename request in id order; a request that would repeat a name is skipped.
WITH RECURSIVE pairs AS (
  SELECT DISTINCT request_id, pair_no, old_name, new_name FROM rename_requests
), effective AS (
  SELECT request_id, old_name, arg_max(new_name, pair_no) AS new_name FROM pairs GROUP BY request_id, old_name
), requests AS (
  SELECT row_number() OVER (ORDER BY request_id) AS k,
         map_from_entries(list(struct_pack(k := old_name, v := new_name))) AS m
  FROM effective GROUP BY request_id
), fold(k, orig, cur, changes) AS (
  SELECT 0::BIGINT, list(published_name), list(published_name), list(0)
  FROM column_contract WHERE contract_id = 1
  UNION ALL
  SELECT s.k1, s.orig,
         CASE WHEN len(list_distinct(s.nxt)) = len(s.nxt) THEN s.nxt ELSE s.cur END,
         list_transform(generate_series(1, len(s.cur)),
                        lambda i: s.changes[i] + CASE WHEN len(list_distinct(s.nxt)) = len(s.nxt)
                                                  AND s.nxt[i] <> s.cur[i] THEN 1 ELSE 0 END)
  FROM (SELECT f.*, list_transform(f.cur, lambda x: coalesce(map_extract(r.m, x)[1], x)) AS nxt, f.k + 1 AS k1
        FROM fold f JOIN requests r ON r.k = f.k + 1) s
), last AS (
  SELECT * FROM fold ORDER BY k DESC LIMIT 1
)
SELECT orig[i] AS original_name, cur[i] AS final_name, changes[i]::INTEGER AS changes
FROM (SELECT *, unnest(generate_series(1, len(orig))) AS i FROM last)
