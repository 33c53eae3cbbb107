-- One row per Regions element of every document that parses as JSON, with 0-based positions.
WITH d AS (SELECT doc_id, fetched_at, body FROM manifest_docs WHERE body IS NOT NULL AND json_valid(body)),
a AS (SELECT doc_id, fetched_at, generate_subscripts(accts, 1) - 1 AS ap, unnest(accts) AS acct
      FROM (SELECT doc_id, fetched_at, CAST(json_extract(body, '$.Accounts') AS JSON[]) AS accts FROM d)),
r AS (SELECT doc_id, fetched_at, ap, json_extract_string(acct, '$.AccountNumber') AS num,
             json_extract_string(acct, '$.AccountName') AS nm, CAST(json_extract(acct, '$.Regions') AS JSON[]) AS regs
      FROM a),
x AS (SELECT doc_id, fetched_at, ap, num, nm, generate_subscripts(regs, 1) - 1 AS rp, unnest(regs) AS reg FROM r)
SELECT doc_id, fetched_at, CAST(ap AS INTEGER) AS account_pos, CAST(rp AS INTEGER) AS region_pos,
       num AS account_number, nm AS account_name, json_extract_string(reg, '$.RegionName') AS region_name,
       json_extract_string(reg, '$.LatestAmiId') AS latest_image_id
FROM x
