-- Copy (ready) or wait for each current source-region snapshot named for the day.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY listed_at DESC, state DESC) AS rn
                            FROM snapshots) WHERE rn = 1),
i AS (SELECT instance_id, instance_name || '-save-20261231' AS nm, db_key_id, volume_key_id,
             CASE WHEN region = 'us-west-2' THEN 'us-west-2' ELSE 'us-east-1' END AS src,
             CASE WHEN region = 'us-west-2' THEN 'us-east-1' ELSE 'us-west-2' END AS tgt
      FROM instances WHERE instance_name IS NOT NULL)
SELECT i.instance_id, c.snapshot_id, c.kind,
       CASE WHEN (c.kind = 'db' AND c.state = 'available') OR (c.kind = 'volume' AND c.state = 'completed')
            THEN 'copy' ELSE 'wait' END AS action,
       i.tgt AS target_region,
       CASE WHEN c.kind = 'db' THEN i.db_key_id WHEN c.kind = 'volume' THEN i.volume_key_id END AS key_id,
       CASE WHEN c.kind = 'db' THEN c.name END AS target_name,
       CASE WHEN c.kind = 'volume' THEN 'copy of ' || c.name || ' in ' || i.src END AS description,
       CASE WHEN c.kind = 'volume' THEN true END AS encrypted
FROM i JOIN cur c ON c.name = i.nm AND c.region = i.src
