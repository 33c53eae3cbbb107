-- Databases named in the comma-joined names of the LEDGER group's servers.
WITH l AS (SELECT string_split(string_agg(instance_name, ','), ',') AS names FROM instances WHERE instance_group = 'LEDGER')
SELECT d.db_resource_id, d.db_instance_id, d.region, d.status FROM db_instances d, l
WHERE d.db_instance_id <> '' AND list_contains(l.names, d.db_instance_id)
