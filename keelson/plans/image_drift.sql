-- Servers whose current image differs from the latest image of the newest parseable manifest.
WITH d AS (SELECT doc_id, fetched_at, body FROM manifest_docs WHERE body IS NOT NULL AND json_valid(body)),
latest AS (SELECT doc_id, body FROM d ORDER BY fetched_at DESC, doc_id DESC LIMIT 1),
a AS (SELECT generate_subscripts(accts, 1) AS ap, unnest(accts) AS acct
      FROM (SELECT CAST(json_extract(body, '$.Accounts') AS JSON[]) AS accts FROM latest)),
ac AS (SELECT ap, json_extract_string(acct, '$.AccountNumber') AS num, json_extract_string(acct, '$.AccountName') AS nm,
              CAST(json_extract(acct, '$.Regions') AS JSON[]) AS regs FROM a),
r AS (SELECT ap, num, generate_subscripts(regs, 1) AS rp, unnest(regs) AS reg FROM ac),
rr AS (SELECT ap, rp, num, json_extract_string(reg, '$.RegionName') AS rn, json_extract_string(reg, '$.LatestAmiId') AS img FROM r),
names AS (SELECT num, arg_max(nm, ap) AS account_name FROM ac GROUP BY num),
imgs AS (SELECT num, rn, arg_max(img, ap * 100000 + rp) AS latest_image_id FROM rr GROUP BY num, rn)
SELECT i.instance_id, i.current_image_id, m.latest_image_id
FROM instances i LEFT JOIN names n ON n.num = i.account_number
LEFT JOIN imgs m ON m.num = i.account_number AND m.rn = i.region
WHERE m.latest_image_id IS NOT NULL AND (i.current_image_id IS NULL OR i.current_image_id <> m.latest_image_id)
