WITH cur AS (
  SELECT * FROM snapshots QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY listed_at DESC, state DESC) = 1),
ready AS (
  SELECT *, CASE WHEN regexp_full_match(name, '(?s).*-save-[0-9]{8}') THEN left(name, length(name) - 14) END AS owner FROM cur
  WHERE (kind = 'db' AND state = 'available') OR (kind = 'volume' AND state = 'completed')),
chosen AS (
  SELECT owner, region, kind, snapshot_id, CAST(try_strptime(right(name, 8), '%Y%m%d') AS DATE) AS day FROM ready
  WHERE owner IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY owner, region, day, kind, CASE kind WHEN 'volume' THEN coalesce('v' || volume_id, 's' || snapshot_id) END
    ORDER BY created_at DESC, snapshot_id DESC) = 1),
days AS (
  SELECT owner, region, day, max(snapshot_id) FILTER (kind = 'db') AS db,
         list(snapshot_id ORDER BY snapshot_id) FILTER (kind = 'volume') AS vols
  FROM chosen WHERE day IS NOT NULL GROUP BY owner, region, day),
latest AS (
  SELECT * FROM days WHERE db IS NOT NULL AND vols IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY owner, region ORDER BY day DESC) = 1)
SELECT i.instance_id, r.region, l.day AS recovery_day, l.db AS db_snapshot_id, coalesce(l.vols, []) AS volume_snapshot_ids
FROM instances i CROSS JOIN (VALUES ('us-east-1'), ('us-west-2')) r(region)
LEFT JOIN latest l ON l.owner = i.instance_name AND l.region = r.region
WHERE i.instance_name IS NOT NULL
