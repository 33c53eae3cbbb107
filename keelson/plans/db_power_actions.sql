-- Stop mode over databases whose identifier contains '-prd-'.
SELECT db_resource_id, db_instance_id, status, CASE WHEN status = 'available' THEN 'stop' ELSE 'ignore' END AS action
FROM db_instances WHERE contains(db_instance_id, '-prd-')
