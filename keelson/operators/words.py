"""Word statistics over ordered word lists (``array<string>`` per row).

Distances between two words are computed with one pass over each list inside
the JVM (a fold that carries the last position of each word), so they need no
shuffle and no position self-join: cost is linear in the list length and a
long list cannot create a hot task beyond its own size. Corpus-wide counts
explode the lists and aggregate with map-side partial aggregation, which keeps
very frequent words from landing whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_PAIRS = 100


def _fold_positions(words: Column, first: Column, second: Column) -> Column:
    """Fold over ``words`` carrying (position, last first, last second, best gap)."""
    init = F.struct(
        F.lit(0).alias("i"),
        F.lit(None).cast("int").alias("a"),
        F.lit(None).cast("int").alias("b"),
        F.lit(None).cast("int").alias("best"),
    )

    def step(acc, w):
        a = F.when(w == first, acc["i"]).otherwise(acc["a"])
        b = F.when(w == second, acc["i"]).otherwise(acc["b"])
        best = F.least(acc["best"], F.abs(a - b))
        return F.struct((acc["i"] + 1).alias("i"), a.alias("a"), b.alias("b"), best.alias("best"))

    return F.aggregate(words, init, step)


def min_distance_expr(words: Column, first: Column, second: Column) -> Column:
    """Smallest |i - j| with words[i] == first and words[j] == second; -1 if none.

    Equal words give 0 when present. Null words and null elements never match.
    """
    return F.coalesce(_fold_positions(words, first, second)["best"], F.lit(-1))


def last_distance_expr(words: Column, first: Column, second: Column) -> Column:
    """|p - q| for the last occurrences p of first and q of second; -1 if either is absent."""
    acc = _fold_positions(words, first, second)
    return F.coalesce(F.abs(acc["a"] - acc["b"]), F.lit(-1))


def word_min_distance(df: DataFrame, first: str, second: str, id_col: str = "list_id",
                      words_col: str = "words", out_col: str = "min_distance") -> DataFrame:
    """Per row, the minimum distance between ``first`` and ``second``."""
    return df.select(F.col(id_col), min_distance_expr(F.col(words_col), F.lit(first), F.lit(second))
                     .cast("int").alias(out_col))


def word_last_distance(df: DataFrame, first: str, second: str, id_col: str = "list_id",
                       words_col: str = "words", out_col: str = "last_distance") -> DataFrame:
    """Per row, the distance between the last occurrences of ``first`` and ``second``."""
    return df.select(F.col(id_col), last_distance_expr(F.col(words_col), F.lit(first), F.lit(second))
                     .cast("int").alias(out_col))


def tokenize(text: Column) -> Column:
    """Split text on white space into an ordered word list."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def find_passages(docs: DataFrame, words: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts that hold all ``words``, with the shortest passage that does: ``span``, ``start`` and ``passage``.

    Words match whole runs between white space exactly. One pass over the matching positions keeps the last
    place of each word: the passage that ends here starts at the earliest of them. Of equally short
    passages the first is taken. Texts without one of the words are dropped before they are split.
    """
    words = list(dict.fromkeys(words))
    if not words:
        raise ValueError("at least one word is needed")
    has_all = F.lit(True)
    for w in words:
        has_all = has_all & F.col(text_col).contains(w)
    tokens = F.regexp_extract_all(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    split = docs.where(has_all).select(F.col(id_col), tokens.alias("tokens"))
    hits = F.filter(F.transform("tokens", lambda w, i: F.struct(i.alias("pos"), w.alias("w"))), lambda h: h["w"].isin(*words))
    none = F.lit(None).cast("int")
    init = F.struct(*[none.alias(f"w{k}") for k in range(len(words))], none.alias("span"), none.alias("start"))

    def step(acc, h):
        last = [F.when(h["w"] == w, h["pos"]).otherwise(acc[f"w{k}"]) for k, w in enumerate(words)]
        complete = F.lit(True)
        for place in last:
            complete = complete & place.isNotNull()
        start = F.array_min(F.array(*last))
        shorter = complete & (acc["span"].isNull() | (h["pos"] - start < acc["span"]))
        return F.struct(*[x.alias(f"w{k}") for k, x in enumerate(last)],
                        F.when(shorter, h["pos"] - start).otherwise(acc["span"]).alias("span"),
                        F.when(shorter, start).otherwise(acc["start"]).alias("start"))

    found = split.withColumn("best", F.aggregate(hits, init, step)).where("best.span is not null")
    return found.select(id_col, "best.span", "best.start", F.array_join(
        F.slice("tokens", F.col("best.start") + 1, F.col("best.span") + 1), " ").alias("passage"))


def _matchable(word: Column) -> Column:
    """Pair words that are null or empty match nothing."""
    return F.when(F.length(word) > 0, word)


def _fold_hits(hits: Column, first: Column, second: Column) -> Column:
    """Minimum distance over (pos, w) hits in position order; -1 when a word is missing."""
    init = F.struct(F.lit(None).cast("int").alias("a"), F.lit(None).cast("int").alias("b"),
                    F.lit(None).cast("int").alias("best"))

    def step(acc, h):
        a = F.when(h["w"] == first, h["pos"]).otherwise(acc["a"])
        b = F.when(h["w"] == second, h["pos"]).otherwise(acc["b"])
        return F.struct(a.alias("a"), b.alias("b"), F.least(acc["best"], F.abs(a - b)).alias("best"))

    return F.coalesce(F.aggregate(hits, init, step)["best"], F.lit(-1))


def word_pair_distances(lists: DataFrame, pairs: DataFrame, id_col: str = "list_id",
                        words_col: str = "words") -> DataFrame:
    """Minimum distance for every (list row, pair row).

    ``pairs`` has ``pair_id, first_word, second_word``. Pairs are gathered in chunks of about ``CHUNK_PAIRS``, one row
    each, and lists meet these rows by an equality join on the chunk number. However many pairs there are, the
    lists are read once; Spark broadcasts the chunks while they are small. A list is reduced to the positions of
    a chunk's words first, and only these are folded for each pair.
    """
    n_chunks = max(1, -(-pairs.count() // CHUNK_PAIRS))
    pair = F.struct("pair_id", _matchable(F.col("first_word")).alias("first_word"), _matchable(F.col("second_word")).alias("second_word"))
    chunks = (pairs.groupBy(F.pmod(F.xxhash64("pair_id"), F.lit(n_chunks)).cast("int").alias("_chunk"))
              .agg(F.collect_list(pair).alias("_pairs"))
              .withColumn("_words", F.array_distinct(F.concat("_pairs.first_word", "_pairs.second_word"))))
    spread = lists.select(F.col(id_col), F.col(words_col).alias("_list"), F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))).alias("_chunk"))
    hits = F.filter(F.transform("_list", lambda w, i: F.struct(i.alias("pos"), w.alias("w"))),
                    lambda h: F.array_contains(F.col("_words"), h["w"]))
    # Generating one row per pair keeps the short hit array computed once per list and chunk.
    per_pair = spread.join(chunks, "_chunk").select(F.col(id_col), hits.alias("_hits"), "_pairs").select(
        F.col(id_col), "_hits", F.inline("_pairs"))
    return per_pair.select(
        F.col(id_col), F.col("pair_id").cast("int"),
        _fold_hits(F.col("_hits"), F.col("first_word"), F.col("second_word")).cast("int").alias("min_distance"))


def word_frequencies(lists: DataFrame, words_col: str = "words") -> DataFrame:
    """Occurrences of every non-null word, and the number of list rows holding it.

    Each row contributes (word, 1, 0) per element and (word, 0, 1) per distinct
    element, so one aggregation with map-side combine yields both counts.
    """
    w = F.col(words_col)
    marks = F.concat(
        F.transform(w, lambda x: F.struct(x.alias("word"), F.lit(1).alias("o"), F.lit(0).alias("l"))),
        F.transform(F.array_distinct(w), lambda x: F.struct(x.alias("word"), F.lit(0).alias("o"), F.lit(1).alias("l"))),
    )
    return (lists.select(F.inline(marks))
            .where(F.col("word").isNotNull())
            .groupBy("word")
            .agg(F.sum("o").cast("long").alias("occurrences"), F.sum("l").cast("long").alias("lists")))


def word_positions_index(lists: DataFrame, id_col: str = "list_id", words_col: str = "words") -> DataFrame:
    """Inverted index: per (list id, word) the ascending distinct positions."""
    return (lists.select(F.col(id_col), F.posexplode(words_col).alias("pos", "word"))
            .where(F.col("word").isNotNull())
            .groupBy(id_col, "word")
            .agg(F.array_sort(F.collect_set(F.col("pos").cast("int"))).alias("positions")))


def word_cooccurrence(lists: DataFrame, k: int = 3, words_col: str = "words") -> DataFrame:
    """Count position pairs within ``k`` of each other, per ordered word pair a < b.

    For each offset d in 1..k a list is zipped with itself shifted by d
    (two slices), giving every position pair at that distance without a
    lambda, so the work stays in generated code. Pairs of distinct non-null
    words are ordered and counted with map-side partial aggregation. Work is
    O(length * k) per list, never all pairs of a list.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = F.col(words_col)
    n = F.size(w)
    shifted = [F.arrays_zip(F.slice(w, 1, F.greatest(n - d, F.lit(0))).alias("x"),
                            F.slice(w, d + 1, F.greatest(n - d, F.lit(0))).alias("y"))
               for d in range(1, k + 1)]
    pairs = (lists.where(w.isNotNull() & (n > 1)).select(F.inline(F.concat(*shifted)))
             .where(F.col("x").isNotNull() & F.col("y").isNotNull() & (F.col("x") != F.col("y"))))
    return (pairs.select(F.least("x", "y").alias("word_a"), F.greatest("x", "y").alias("word_b"))
            .groupBy("word_a", "word_b").agg(F.count(F.lit(1)).alias("n")))


def approx_distinct_words(lists: DataFrame, group_col: str = "source", words_col: str = "words",
                          rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null words per group."""
    return (lists.select(F.col(group_col), F.explode(words_col).alias("word"))
            .where(F.col("word").isNotNull())
            .groupBy(group_col)
            .agg(F.approx_count_distinct("word", rsd).cast("long").alias("distinct_words")))


def top_words(lists: DataFrame, k: int = 50, words_col: str = "words") -> DataFrame:
    """The ``k`` most frequent non-null words with their counts.

    Counts are aggregated with map-side combine, and the top ``k`` are taken
    with a distributed take-ordered, so no single task and not Spark's driver sees all words.
    """
    counts = (lists.select(F.explode(words_col).alias("word"))
              .where(F.col("word").isNotNull())
              .groupBy("word").agg(F.count(F.lit(1)).alias("approx_count")))
    return counts.orderBy(F.col("approx_count").desc(), F.col("word")).limit(k)
