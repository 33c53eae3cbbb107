-- The stream over all listings ends equal to the current state per snapshot.
SELECT snapshot_id, state, listed_at
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY listed_at DESC, state DESC) AS rn FROM snapshots)
WHERE rn = 1
