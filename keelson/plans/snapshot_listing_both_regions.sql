-- Every database snapshot row of a server in its source or target region, marked by side.
WITH i AS (SELECT instance_id, instance_name,
                  CASE WHEN region = 'us-west-2' THEN 'us-west-2' ELSE 'us-east-1' END AS src,
                  CASE WHEN region = 'us-west-2' THEN 'us-east-1' ELSE 'us-west-2' END AS tgt
           FROM instances WHERE instance_name IS NOT NULL)
SELECT i.instance_id, s.snapshot_id, s.region, CASE WHEN s.region = i.src THEN 'source' ELSE 'target' END AS side
FROM snapshots s JOIN i ON s.instance_name = i.instance_name
WHERE s.kind = 'db' AND s.region IN (i.src, i.tgt)
