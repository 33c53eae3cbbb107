-- Fields of the identity document; documents that are not valid JSON give nulls.
SELECT instance_id,
       CASE WHEN json_valid(identity_doc) THEN json_extract_string(identity_doc, '$.accountId') END AS account_id,
       CASE WHEN json_valid(identity_doc) THEN json_extract_string(identity_doc, '$.region') END AS doc_region,
       CASE WHEN json_valid(identity_doc) THEN json_extract_string(identity_doc, '$.imageId') END AS doc_image_id
FROM instances
