SELECT CAST(count(*) AS BIGINT) AS row_count FROM catalog_tables
