-- Per UTC creation day, region and kind: current snapshots and distinct owning servers.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY listed_at DESC, state DESC) AS rn
                            FROM snapshots) WHERE rn = 1)
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, region, kind, CAST(count(*) AS BIGINT) AS snapshots,
       CAST(count(DISTINCT CASE WHEN kind = 'db' THEN instance_name
                                WHEN kind = 'volume' AND strpos(name, '-save-') > 0
                                THEN regexp_extract(name, '^(.*)-save-', 1) END) AS BIGINT) AS instances
FROM cur GROUP BY 1, 2, 3
