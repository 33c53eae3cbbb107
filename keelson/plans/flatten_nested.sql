-- Tags of four tables, and the regions of every account of the manifests that are whole JSON; positions from 0.
WITH t AS (
    SELECT 'instances' AS source, instance_id AS id, tags FROM instances
    UNION ALL SELECT 'volumes', volume_id, tags FROM volumes
    UNION ALL SELECT 'scaling_groups', group_name, tags FROM scaling_groups
    UNION ALL SELECT 'snapshots', snapshot_id, tags FROM snapshots),
tag AS (SELECT source, id, generate_subscripts(tags, 1) - 1 AS p, unnest(tags) AS tag FROM t),
d AS (SELECT doc_id, CAST(json_extract(body, '$.Accounts') AS JSON[]) AS accounts FROM manifest_docs WHERE json_valid(body)),
a AS (SELECT doc_id, generate_subscripts(accounts, 1) - 1 AS ap, unnest(accounts) AS account FROM d),
g AS (SELECT doc_id, ap, CAST(json_extract(account, '$.Regions') AS JSON[]) AS regions FROM a),
r AS (SELECT doc_id, ap, generate_subscripts(regions, 1) - 1 AS rp, unnest(regions) AS region FROM g)
SELECT source, id, [CAST(p AS INTEGER)] AS positions, tag.Key AS name, tag.Value AS value FROM tag
UNION ALL
SELECT 'manifest_docs', CAST(doc_id AS VARCHAR), [CAST(ap AS INTEGER), CAST(rp AS INTEGER)],
       json_extract_string(region, '$.RegionName'), json_extract_string(region, '$.LatestAmiId')
FROM r
