WITH r AS (SELECT *, coalesce((kind IN ('db_snapshot', 'volume') AND lower(trim(state)) = 'available')
                              OR (kind = 'volume_snapshot' AND lower(trim(state)) = 'completed'), false) AS ready
           FROM status_log),
g AS (SELECT resource_id, min(ts) AS first_ts, min(CASE WHEN ready THEN ts END) AS ready_ts FROM r GROUP BY 1)
SELECT resource_id, first_ts, ready_ts,
       CAST(trunc((epoch_us(ready_ts) - epoch_us(first_ts)) / 1000000.0) AS BIGINT) AS wait_seconds
FROM g WHERE ready_ts IS NOT NULL
