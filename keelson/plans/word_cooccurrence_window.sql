-- Position pairs within 3 of each other holding two different words, per ordered word pair.
WITH l AS MATERIALIZED (SELECT row_number() OVER () AS rid, words FROM word_lists),
e AS (SELECT rid, unnest(words) AS w, generate_subscripts(words, 1) AS pos FROM l)
SELECT least(a.w, b.w) AS word_a, greatest(a.w, b.w) AS word_b, CAST(count(*) AS BIGINT) AS n
FROM e a JOIN e b ON a.rid = b.rid AND b.pos > a.pos AND b.pos <= a.pos + 3
WHERE a.w IS NOT NULL AND b.w IS NOT NULL AND a.w <> b.w
GROUP BY 1, 2
