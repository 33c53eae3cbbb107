-- Minimum distance for every (word list row, pair); empty or null pair words never match.
WITH l AS MATERIALIZED (SELECT row_number() OVER () AS rid, list_id, words FROM word_lists),
pr AS (SELECT pair_id, nullif(first_word, '') AS f, nullif(second_word, '') AS s FROM word_pairs),
p AS (SELECT rid, w, pos FROM (SELECT rid, unnest(words) AS w, generate_subscripts(words, 1) AS pos FROM l)),
h AS (SELECT p.rid, pr.pair_id, p.pos, p.w = pr.f AS is_f, p.w = pr.s AS is_s
      FROM p JOIN pr ON p.w = pr.f OR p.w = pr.s),
m AS (SELECT rid, pair_id,
             max(CASE WHEN is_f THEN pos END) OVER w AS la, max(CASE WHEN is_s THEN pos END) OVER w AS lb
      FROM h WINDOW w AS (PARTITION BY rid, pair_id ORDER BY pos ROWS UNBOUNDED PRECEDING)),
d AS (SELECT rid, pair_id, min(abs(la - lb)) AS d FROM m GROUP BY rid, pair_id)
SELECT l.list_id, pr.pair_id, CAST(coalesce(d.d, -1) AS INTEGER) AS min_distance
FROM l CROSS JOIN pr LEFT JOIN d ON d.rid = l.rid AND d.pair_id = pr.pair_id
