WITH cur AS (
  SELECT * FROM snapshots QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY listed_at DESC, state DESC) = 1),
ready AS (
  SELECT *, CASE WHEN regexp_full_match(name, '(?s).*-save-[0-9]{8}') THEN left(name, length(name) - 14) END AS owner FROM cur
  WHERE (kind = 'db' AND state = 'available') OR (kind = 'volume' AND state = 'completed'))
SELECT CASE kind WHEN 'db' THEN instance_name ELSE owner END AS server, kind, count(*) AS snapshots,
       CAST(sum(size_gib) AS BIGINT) AS total_gib, count(*) - count(size_gib) AS unsized
FROM ready LEFT JOIN snapshot_sizes USING (snapshot_id) GROUP BY 1, 2
