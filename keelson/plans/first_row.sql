SELECT * FROM catalog_tables ORDER BY table_name COLLATE "binary" ASC NULLS LAST, owner ASC NULLS LAST LIMIT 1
