-- Per volume row: a map with the first entry of each non-null key.
SELECT volume_id,
       CASE WHEN tags IS NOT NULL THEN map_from_entries(
           list_filter(tags, lambda t, i: t.Key IS NOT NULL
                       AND list_position(list_transform(tags, lambda x: x.Key), t.Key) = i)) END AS tag_map
FROM volumes
