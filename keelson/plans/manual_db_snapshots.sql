SELECT snapshot_id, region, name, state, created_at FROM snapshots
WHERE kind = 'db' AND instance_name = 'ledger_core-prd-db01' AND snapshot_type = 'manual'
