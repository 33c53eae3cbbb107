-- Status code per named server: 2 for each kind whose snapshot of the day already exists.
WITH i AS (SELECT instance_id, instance_name || '-save-20261231' AS nm,
                  CASE WHEN region = 'us-west-2' THEN 'us-west-2' ELSE 'us-east-1' END AS src
           FROM instances WHERE instance_name IS NOT NULL)
SELECT instance_id,
       CAST(2 * (EXISTS (SELECT 1 FROM snapshots s WHERE s.kind = 'db' AND s.region = src AND s.name = nm))::INT
          + 2 * (EXISTS (SELECT 1 FROM snapshots s WHERE s.kind = 'volume' AND s.region = src AND s.name = nm))::INT
            AS INTEGER) AS status_code
FROM i
