-- Servers and kinds without a ready dated snapshot created on or after 2026-12-28 (UTC date).
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY listed_at DESC, state DESC) AS rn
                            FROM snapshots) WHERE rn = 1),
i AS (SELECT instance_id, instance_name, k.kind FROM instances, (VALUES ('db'), ('volume')) AS k(kind)
      WHERE instance_name IS NOT NULL),
r AS (SELECT i.instance_id, i.kind,
             (SELECT max(c.created_at) FROM cur c
              WHERE c.kind = i.kind AND c.state IN ('available', 'completed')
                AND starts_with(c.name, i.instance_name || '-save-')
                AND length(c.name) = length(i.instance_name) + 14
                AND regexp_full_match(right(c.name, 8), '[0-9]{8}')) AS last_ready
      FROM i)
SELECT * FROM r WHERE last_ready IS NULL OR CAST(last_ready AT TIME ZONE 'UTC' AS DATE) < DATE '2026-12-28'
