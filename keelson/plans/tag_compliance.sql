WITH i AS (SELECT instance_id,
                  list_sort(list_filter(['INSTANCE_GROUP', 'ENV_LEVEL', 'APP_OWNER'],
                            lambda k: coalesce(len(list_filter(tags, lambda t: t.Key = k AND length(t.Value) > 0)), 0) = 0)) AS missing
           FROM instances),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY volume_id ORDER BY listed_at DESC, state DESC) AS rn
                     FROM volumes) WHERE rn = 1)
SELECT DISTINCT 'instance' AS resource_type, instance_id AS resource_id, missing FROM i WHERE len(missing) > 0
UNION ALL
SELECT 'volume', volume_id, ['SNAP_AUTOMATE|AMI_AUTOMATE'] FROM v
WHERE coalesce(len(list_filter(tags, lambda t: t.Key IN ('SNAP_AUTOMATE', 'AMI_AUTOMATE') AND length(t.Value) > 0)), 0) = 0
