-- One row per snapshot: its latest listing (ties: greatest state).
SELECT snapshot_id, kind, region, instance_name, volume_id, name, snapshot_type, state, created_at, listed_at
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY listed_at DESC, state DESC) AS rn FROM snapshots)
WHERE rn = 1
