-- Distinct listings that arrived more than one day after creation.
SELECT DISTINCT snapshot_id, created_at, listed_at,
       CAST(trunc((epoch_us(listed_at) - epoch_us(created_at)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM snapshots WHERE listed_at - created_at > INTERVAL 1 DAY
