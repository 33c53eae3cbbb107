WITH i AS (SELECT instance_id, instance_group, env_level, instance_name || '-save-20261231' AS nm,
                  CASE WHEN region = 'us-west-2' THEN 'us-west-2' ELSE 'us-east-1' END AS src
           FROM instances WHERE instance_name IS NOT NULL),
e AS (SELECT *, EXISTS (SELECT 1 FROM snapshots s WHERE s.kind = 'db' AND s.region = src AND s.name = nm)
                AND EXISTS (SELECT 1 FROM snapshots s WHERE s.kind = 'volume' AND s.region = src AND s.name = nm) AS has_both
      FROM i)
SELECT instance_group, env_level, CAST(count(*) AS BIGINT) AS instances,
       CAST(count(*) FILTER (WHERE has_both) AS BIGINT) AS covered,
       CAST(count(*) FILTER (WHERE has_both) AS DOUBLE) / count(*) AS share
FROM e GROUP BY 1, 2
