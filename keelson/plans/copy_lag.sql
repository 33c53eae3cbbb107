-- Seconds from each present source snapshot's creation to its copy's creation.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY listed_at DESC, state DESC) AS rn
                            FROM snapshots) WHERE rn = 1)
SELECT c.snapshot_id, c.source_snapshot_id,
       CAST(trunc((epoch_us(c.created_at) - epoch_us(s.created_at)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM cur c JOIN cur s ON s.snapshot_id = c.source_snapshot_id
