-- Stop: scaling groups tagged INSTANCE_GROUP=LEDGER with a Name tag value containing '-prd-'.
SELECT group_name, CAST(desired_capacity AS INTEGER) AS old_capacity, 0 AS new_capacity FROM scaling_groups
WHERE len(list_filter(tags, lambda t: t.Key = 'INSTANCE_GROUP' AND t.Value = 'LEDGER')) > 0
  AND len(list_filter(tags, lambda t: t.Key = 'Name' AND contains(t.Value, '-prd-'))) > 0
