-- Create or skip today's database snapshot per server, and one snapshot per SNAP_AUTOMATE volume.
WITH i AS (SELECT instance_id, instance_name, instance_name || '-save-20261231' AS nm,
                  CASE WHEN region = 'us-west-2' THEN 'us-west-2' ELSE 'us-east-1' END AS src
           FROM instances WHERE instance_name IS NOT NULL),
e AS (SELECT i.*,
             EXISTS (SELECT 1 FROM snapshots s WHERE s.kind = 'db' AND s.region = src AND s.name = nm) AS dbx,
             EXISTS (SELECT 1 FROM snapshots s WHERE s.kind = 'volume' AND s.region = src AND s.name = nm) AS vx
      FROM i),
v AS (SELECT DISTINCT volume_id, region, list_filter(tags, lambda t: t.Key = 'SNAP_AUTOMATE')[1].Value AS owner FROM volumes)
SELECT instance_id, 'db' AS kind, CAST(NULL AS VARCHAR) AS volume_id,
       CASE WHEN dbx THEN 'skip' ELSE 'create' END AS action, nm AS snapshot_name, src AS source_region FROM e
UNION ALL
SELECT instance_id, 'volume', NULL, 'skip', nm, src FROM e WHERE vx
UNION ALL
SELECT DISTINCT e.instance_id, 'volume', v.volume_id, 'create', nm, src
FROM e JOIN v ON v.owner = e.instance_name AND v.region = e.src WHERE NOT vx
