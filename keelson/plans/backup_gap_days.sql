-- (server, kind, day) of 2026-09-01..2026-12-31 with no current snapshot named '<server>-save-<yyyyMMdd>'.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY listed_at DESC, state DESC) AS rn
                            FROM snapshots) WHERE rn = 1),
names AS (SELECT DISTINCT kind, name FROM cur WHERE name IS NOT NULL),
g AS (SELECT i.instance_id, i.instance_name, k.kind, CAST(d AS DATE) AS day
      FROM instances i, (VALUES ('db'), ('volume')) AS k(kind),
           generate_series(DATE '2026-09-01', DATE '2026-12-31', INTERVAL 1 DAY) AS t(d)
      WHERE i.instance_name IS NOT NULL)
SELECT g.instance_id, g.kind, g.day FROM g
WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.kind = g.kind
                  AND n.name = g.instance_name || '-save-' || strftime(g.day, '%Y%m%d'))
