SELECT region, status, CAST(count(*) AS BIGINT) AS n FROM db_instances GROUP BY 1, 2
