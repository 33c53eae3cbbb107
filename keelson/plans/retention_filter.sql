SELECT snapshot_id, name, created_at FROM snapshots
WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) < DATE '2026-12-24'
