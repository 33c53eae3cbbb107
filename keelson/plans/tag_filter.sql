SELECT volume_id, region, state, listed_at FROM volumes
WHERE len(list_filter(tags, lambda t: t.Key = 'SNAP_AUTOMATE' AND t.Value = 'ledger_core-prd-db01')) > 0
