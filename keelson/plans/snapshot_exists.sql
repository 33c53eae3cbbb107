-- Per named server and kind: does today's snapshot name exist in its source region?
WITH i AS (SELECT instance_id, instance_name || '-save-20261231' AS snapshot_name,
                  CASE WHEN region = 'us-west-2' THEN 'us-west-2' ELSE 'us-east-1' END AS source_region
           FROM instances WHERE instance_name IS NOT NULL),
k AS (SELECT * FROM (VALUES ('db'), ('volume')) AS v(kind))
SELECT i.instance_id, k.kind, i.snapshot_name, i.source_region,
       EXISTS (SELECT 1 FROM snapshots s WHERE s.kind = k.kind AND s.region = i.source_region
               AND s.name = i.snapshot_name) AS "exists"
FROM i, k
