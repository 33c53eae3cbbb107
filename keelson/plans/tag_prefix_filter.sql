SELECT snapshot_id, kind, region, name, created_at FROM snapshots
WHERE starts_with(name, 'ledger_core-prd-db01-save-')
