-- The ungated purge, restricted to kinds whose snapshot of the day did not exist yet.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY listed_at DESC, state DESC) AS rn
                            FROM snapshots) WHERE rn = 1
             AND region IN ('us-east-1', 'us-west-2')
             AND CAST(created_at AT TIME ZONE 'UTC' AS DATE) < DATE '2026-12-24'),
i AS (SELECT instance_id, instance_name, instance_name || '-save-20261231' AS nm,
             CASE WHEN region = 'us-west-2' THEN 'us-west-2' ELSE 'us-east-1' END AS src
      FROM instances WHERE instance_name IS NOT NULL)
SELECT i.instance_id, c.snapshot_id, c.kind, c.region, c.created_at
FROM i JOIN cur c ON c.kind = 'db' AND c.instance_name = i.instance_name AND c.snapshot_type = 'manual'
WHERE NOT EXISTS (SELECT 1 FROM snapshots s WHERE s.kind = 'db' AND s.region = i.src AND s.name = i.nm)
UNION ALL
SELECT i.instance_id, c.snapshot_id, c.kind, c.region, c.created_at
FROM i JOIN cur c ON c.kind = 'volume' AND starts_with(c.name, i.instance_name || '-save-')
WHERE NOT EXISTS (SELECT 1 FROM snapshots s WHERE s.kind = 'volume' AND s.region = i.src AND s.name = i.nm)
