-- Per word list row: smallest |i - j| between a 'the' at i and an 'of' at j, -1 when either is absent.
WITH l AS MATERIALIZED (SELECT row_number() OVER () AS rid, list_id, words FROM word_lists),
p AS (SELECT rid, w, pos FROM (SELECT rid, unnest(words) AS w, generate_subscripts(words, 1) AS pos FROM l)
      WHERE w IN ('the', 'of')),
m AS (SELECT rid,
             max(CASE WHEN w = 'the' THEN pos END) OVER (PARTITION BY rid ORDER BY pos ROWS UNBOUNDED PRECEDING) AS la,
             max(CASE WHEN w = 'of' THEN pos END) OVER (PARTITION BY rid ORDER BY pos ROWS UNBOUNDED PRECEDING) AS lb
      FROM p),
d AS (SELECT rid, min(abs(la - lb)) AS d FROM m GROUP BY rid)
SELECT l.list_id, CAST(coalesce(d.d, -1) AS INTEGER) AS min_distance FROM l LEFT JOIN d USING (rid)
