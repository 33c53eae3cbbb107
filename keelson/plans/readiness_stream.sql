-- The stream over all polls ends equal to the batch readiness rule.
-- Latest poll per resource by (ts, seq, received_at, state) and whether its state is ready.
SELECT resource_id, kind, ts AS latest_ts, state AS latest_state,
       coalesce((kind IN ('db_snapshot', 'volume') AND lower(trim(state)) = 'available')
                OR (kind = 'volume_snapshot' AND lower(trim(state)) = 'completed'), false) AS ready
FROM (SELECT *, row_number() OVER (PARTITION BY resource_id
                                   ORDER BY ts DESC, seq DESC, received_at DESC, state DESC NULLS LAST) AS rn
      FROM status_log)
WHERE rn = 1
