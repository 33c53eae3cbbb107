-- Per word list row: |last 'the' - last 'of'|, -1 when either is absent.
WITH l AS MATERIALIZED (SELECT row_number() OVER () AS rid, list_id, words FROM word_lists),
p AS (SELECT rid, w, pos FROM (SELECT rid, unnest(words) AS w, generate_subscripts(words, 1) AS pos FROM l)),
d AS (SELECT rid, abs(max(CASE WHEN w = 'the' THEN pos END) - max(CASE WHEN w = 'of' THEN pos END)) AS d
      FROM p GROUP BY rid)
SELECT l.list_id, CAST(coalesce(d.d, -1) AS INTEGER) AS last_distance FROM l LEFT JOIN d USING (rid)
