-- Current snapshots whose database or source volume is missing from the inventory.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY listed_at DESC, state DESC) AS rn
                            FROM snapshots) WHERE rn = 1)
SELECT snapshot_id, kind, region, 'no_database' AS reason FROM cur c
WHERE kind = 'db' AND NOT EXISTS (SELECT 1 FROM db_instances d WHERE d.db_instance_id = c.instance_name)
UNION ALL
SELECT snapshot_id, kind, region, 'no_volume' FROM cur c
WHERE kind = 'volume' AND volume_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM volumes v WHERE v.volume_id = c.volume_id)
