-- Ready source snapshots named for the day without a same-kind copy in the target region.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY listed_at DESC, state DESC) AS rn
                            FROM snapshots) WHERE rn = 1),
i AS (SELECT instance_id, instance_name || '-save-20261231' AS nm,
             CASE WHEN region = 'us-west-2' THEN 'us-west-2' ELSE 'us-east-1' END AS src,
             CASE WHEN region = 'us-west-2' THEN 'us-east-1' ELSE 'us-west-2' END AS tgt
      FROM instances WHERE instance_name IS NOT NULL)
SELECT i.instance_id, c.snapshot_id, c.kind
FROM i JOIN cur c ON c.name = i.nm AND c.region = i.src
WHERE ((c.kind = 'db' AND c.state = 'available') OR (c.kind = 'volume' AND c.state = 'completed'))
  AND NOT EXISTS (SELECT 1 FROM cur t WHERE t.region = i.tgt AND t.kind = c.kind AND t.source_snapshot_id = c.snapshot_id)
