-- Stop the LEDGER production stack: resize its scaling groups and stop its available databases.
WITH n AS (SELECT DISTINCT instance_name AS name FROM instances
           WHERE instance_group = 'LEDGER' AND env_level = 'prd' AND instance_name IS NOT NULL)
SELECT 'scaling_group' AS resource_type, group_name AS resource, region, 'set_capacity' AS action, 0 AS new_capacity
FROM scaling_groups g
WHERE len(list_filter(tags, lambda t: t.Key = 'INSTANCE_GROUP' AND t.Value = 'LEDGER')) > 0
  AND EXISTS (SELECT 1 FROM n WHERE len(list_filter(g.tags, lambda t: t.Key = 'Name' AND t.Value = n.name)) > 0)
UNION ALL
SELECT 'database', db_instance_id, region, CASE WHEN status = 'available' THEN 'stop' ELSE 'ignore' END, NULL
FROM db_instances WHERE db_instance_id IN (SELECT name FROM n)
