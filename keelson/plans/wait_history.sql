-- Waits of each resource: polls with pauses of at most ten minutes.
WITH polls AS (SELECT DISTINCT ON (poll_id) resource_id, kind, ts, state FROM status_log),
marked AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS starts
           FROM polls WINDOW w AS (PARTITION BY resource_id, kind ORDER BY ts)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY resource_id, kind ORDER BY ts ROWS UNBOUNDED PRECEDING) AS wait FROM marked)
SELECT resource_id, kind, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS polls,
       min(ts) FILTER ((kind IN ('db_snapshot', 'volume') AND lower(trim(state)) = 'available')
                       OR (kind = 'volume_snapshot' AND lower(trim(state)) = 'completed')) AS ready_at
FROM numbered GROUP BY resource_id, kind, wait
