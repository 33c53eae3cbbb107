SELECT owner, CAST(count(*) AS BIGINT) AS tables, CAST(sum(num_rows) AS BIGINT) AS total_rows,
       CAST(sum(blocks) AS BIGINT) AS total_blocks,
       CAST(count(*) FILTER (WHERE last_analyzed IS NULL
                             OR last_analyzed < TIMESTAMPTZ '2026-12-31 00:00:00+00' - INTERVAL 30 DAY) AS BIGINT) AS stale
FROM catalog_tables GROUP BY owner
