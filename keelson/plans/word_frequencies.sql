-- Occurrences of each non-null word and the number of list rows holding it.
WITH l AS MATERIALIZED (SELECT row_number() OVER () AS rid, words FROM word_lists),
e AS (SELECT rid, unnest(words) AS word FROM l)
SELECT word, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT rid) AS BIGINT) AS lists
FROM e WHERE word IS NOT NULL GROUP BY word
