-- Inverted index: ascending distinct 0-based positions per (list_id, word).
WITH e AS (SELECT list_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS pos FROM word_lists)
SELECT list_id, word, list_sort(list_distinct(list(CAST(pos AS INTEGER)))) AS positions
FROM e WHERE word IS NOT NULL GROUP BY list_id, word
