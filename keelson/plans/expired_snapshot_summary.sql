-- Per server and region: snapshots the ungated purge deletes, and the oldest creation time.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY listed_at DESC, state DESC) AS rn
                            FROM snapshots) WHERE rn = 1
             AND region IN ('us-east-1', 'us-west-2')
             AND CAST(created_at AT TIME ZONE 'UTC' AS DATE) < DATE '2026-12-24'),
i AS (SELECT instance_id, instance_name FROM instances WHERE instance_name IS NOT NULL),
p AS (SELECT i.instance_id, c.region, c.created_at
      FROM i JOIN cur c ON c.kind = 'db' AND c.instance_name = i.instance_name AND c.snapshot_type = 'manual'
      UNION ALL
      SELECT i.instance_id, c.region, c.created_at
      FROM i JOIN cur c ON c.kind = 'volume' AND starts_with(c.name, i.instance_name || '-save-'))
SELECT instance_id, region, CAST(count(*) AS BIGINT) AS n, min(created_at) AS oldest FROM p GROUP BY 1, 2
