-- Volumes (at their latest listing) whose first SNAP_AUTOMATE tag names a server.
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY volume_id ORDER BY listed_at DESC, state DESC) AS rn
                          FROM volumes) WHERE rn = 1)
SELECT i.instance_id, i.instance_name, v.volume_id, v.region AS volume_region, v.state
FROM instances i JOIN v ON list_filter(v.tags, lambda t: t.Key = 'SNAP_AUTOMATE')[1].Value = i.instance_name
