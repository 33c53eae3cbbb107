-- Outdated servers: the first manifest naming another image since the last one naming the server's own.
WITH d AS (SELECT doc_id, fetched_at, body, row_number() OVER (ORDER BY fetched_at, doc_id) AS pos
           FROM manifest_docs WHERE body IS NOT NULL AND json_valid(body)),
a AS (SELECT pos, fetched_at, generate_subscripts(accts, 1) AS ap, unnest(accts) AS acct
      FROM (SELECT pos, fetched_at, CAST(json_extract(body, '$.Accounts') AS JSON[]) AS accts FROM d)),
ac AS (SELECT pos, fetched_at, ap, json_extract_string(acct, '$.AccountNumber') AS num,
              CAST(json_extract(acct, '$.Regions') AS JSON[]) AS regs FROM a),
r AS (SELECT pos, fetched_at, ap, num, generate_subscripts(regs, 1) AS rp, unnest(regs) AS reg FROM ac),
e AS (SELECT pos, fetched_at, num, json_extract_string(reg, '$.RegionName') AS region,
             json_extract_string(reg, '$.LatestAmiId') AS img,
             row_number() OVER (PARTITION BY pos, num, json_extract_string(reg, '$.RegionName') ORDER BY ap DESC, rp DESC) AS rn FROM r),
named AS (SELECT i.instance_id, i.current_image_id, e.pos, e.fetched_at, e.img
          FROM instances i JOIN e ON e.num = i.account_number AND e.region = i.region WHERE e.rn = 1 AND e.img IS NOT NULL),
own AS (SELECT instance_id, coalesce(max(pos) FILTER (img = current_image_id), 0) AS last_own,
               max(img) FILTER (pos = (SELECT max(pos) FROM d)) AS latest FROM named GROUP BY 1)
SELECT n.instance_id, n.current_image_id, o.latest AS latest_image_id, min(n.fetched_at) AS outdated_since,
       CAST(count(DISTINCT n.img) AS INTEGER) AS images_missed
FROM named n JOIN own o USING (instance_id)
WHERE n.pos > o.last_own AND o.latest IS NOT NULL AND o.latest IS DISTINCT FROM n.current_image_id
GROUP BY ALL
