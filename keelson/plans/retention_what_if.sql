-- For each retention of 0 to 60 days: covered snapshots that a purge would delete and keep, and their sizes.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY listed_at DESC, state DESC) AS rn
                            FROM snapshots) WHERE rn = 1 AND region IN ('us-east-1', 'us-west-2')),
c AS (SELECT c.region, c.kind, CAST(c.created_at AT TIME ZONE 'UTC' AS DATE) AS day, z.size_gib
      FROM cur c LEFT JOIN snapshot_sizes z USING (snapshot_id)
      WHERE (c.kind = 'db' AND c.snapshot_type = 'manual' AND c.instance_name IN (SELECT instance_name FROM instances))
         OR (c.kind = 'volume' AND EXISTS (SELECT 1 FROM instances i WHERE starts_with(c.name, i.instance_name || '-save-'))))
SELECT CAST(p.days AS INTEGER) AS retention_days, region, kind,
       count(*) FILTER (day < DATE '2026-12-31' - CAST(p.days AS INTEGER)) AS deleted,
       count(*) FILTER (day >= DATE '2026-12-31' - CAST(p.days AS INTEGER)) AS kept,
       CAST(coalesce(sum(size_gib) FILTER (day < DATE '2026-12-31' - CAST(p.days AS INTEGER)), 0) AS BIGINT) AS deleted_gib,
       CAST(coalesce(sum(size_gib) FILTER (day >= DATE '2026-12-31' - CAST(p.days AS INTEGER)), 0) AS BIGINT) AS kept_gib
FROM c, range(61) p(days)
GROUP BY 1, 2, 3
