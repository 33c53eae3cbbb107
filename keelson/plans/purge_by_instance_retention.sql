-- The ungated purge with each server's own retention_days as the cutoff.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY listed_at DESC, state DESC) AS rn
                            FROM snapshots) WHERE rn = 1 AND region IN ('us-east-1', 'us-west-2')),
i AS (SELECT instance_id, instance_name, retention_days FROM instances
      WHERE instance_name IS NOT NULL AND retention_days IS NOT NULL),
m AS (SELECT i.instance_id, c.snapshot_id, c.kind, c.region, c.created_at, i.retention_days
      FROM i JOIN cur c ON c.kind = 'db' AND c.instance_name = i.instance_name AND c.snapshot_type = 'manual'
      UNION ALL
      SELECT i.instance_id, c.snapshot_id, c.kind, c.region, c.created_at, i.retention_days
      FROM i JOIN cur c ON c.kind = 'volume' AND starts_with(c.name, i.instance_name || '-save-'))
SELECT * FROM m
WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) < DATE '2026-12-31' - CAST(retention_days AS INTEGER)
