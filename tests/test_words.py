"""Word statistics against brute force over small lists built here, odd rows included."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keelson.operators import words as W

DEMO = ["the", "quick", "brown", "fox", "jumped", "over", "the", "lazy", "lazy", "dog"]


def brute_min(ws, a, b):
    if ws is None or a is None or b is None:
        return -1
    pa = [i for i, w in enumerate(ws) if w == a]
    pb = [i for i, w in enumerate(ws) if w == b]
    if not pa or not pb:
        return -1
    return min(abs(i - j) for i in pa for j in pb)


def brute_last(ws, a, b):
    if ws is None:
        return -1
    pa = [i for i, w in enumerate(ws) if w == a]
    pb = [i for i, w in enumerate(ws) if w == b]
    return abs(pa[-1] - pb[-1]) if pa and pb else -1


@pytest.mark.parametrize("first,second,minimum,last", [
    ("lazy", "lazy", 0, 0), ("the", "dog", 3, 3), ("the", "bob", -1, -1), ("the", "quick", 1, 5),
    ("the", "lazy", 1, 2), ("quick", "the", 1, 5), ("fox", "fox", 0, 0), ("The", "dog", -1, -1)])
def test_demo_list(spark, first, second, minimum, last):
    df = spark.createDataFrame([(1, DEMO)], "list_id long, words array<string>")
    assert W.word_min_distance(df, first, second).first()["min_distance"] == minimum
    assert W.word_last_distance(df, first, second).first()["last_distance"] == last


def random_lists(seed=7, n=60):
    rng = random.Random(seed)
    vocab = ["the", "of", "a", "The", "of.", "", "séla", None]
    rows = [(i, [rng.choice(vocab) for _ in range(rng.randint(0, 40))]) for i in range(n)]
    rows += [(n, None), (n + 1, []), (3, ["of", "the"])]  # a null list, an empty one, a repeated id
    return rows


def test_min_and_last_match_brute_force(spark):
    rows = random_lists()
    df = spark.createDataFrame(rows, "list_id long, words array<string>")
    got_min = sorted(tuple(r) for r in W.word_min_distance(df, "the", "of").collect())
    got_last = sorted(tuple(r) for r in W.word_last_distance(df, "the", "of").collect())
    assert got_min == sorted((i, brute_min(ws, "the", "of")) for i, ws in rows)
    assert got_last == sorted((i, brute_last(ws, "the", "of")) for i, ws in rows)
    for (i, m), (_, last) in zip(got_min, got_last):
        assert (m == -1) == (last == -1) and (last == -1 or last >= m)


def test_pair_distances_match_brute_force_and_mirror(spark):
    rows = random_lists(seed=11)
    pairs = [(1, "the", "of"), (2, "of", "the"), (3, "a", "a"), (4, "", "the"), (5, "the", None),
             (6, "The", "of."), (7, "séla", "a"), (8, "zzz", "the")]
    lists = spark.createDataFrame(rows, "list_id long, words array<string>")
    p = spark.createDataFrame(pairs, "pair_id int, first_word string, second_word string")
    got = sorted(tuple(r) for r in W.word_pair_distances(lists, p).collect())

    def norm(w):
        return w if w else None

    want = sorted((i, pid, brute_min(ws, norm(a), norm(b))) for i, ws in rows for pid, a, b in pairs)
    assert got == want
    by = {(i, pid): d for i, pid, d in got}
    assert all(by[(i, 1)] == by[(i, 2)] for i, _ in rows)


def test_many_pairs_read_the_lists_once(spark, scratch_dir):
    rows = random_lists(seed=5, n=10)
    words = ["the", "of", "a", "The", "of.", "séla", "zzz"]
    pairs = [(k, words[k % 7], words[k // 7 % 7]) for k in range(25_000)]
    spark.createDataFrame(rows, "list_id long, words array<string>").write.parquet(f"{scratch_dir}/lists")
    lists = spark.read.parquet(f"{scratch_dir}/lists")
    found = W.word_pair_distances(lists, spark.createDataFrame(pairs, "pair_id int, first_word string, second_word string"))
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().toString().count("parquet") == 1
    least = [(i, {(a, b): brute_min(ws, a, b) for a in words for b in words}) for i, ws in rows]
    assert sorted(tuple(r) for r in found.collect()) == sorted((i, k, own[a, b]) for i, own in least for k, a, b in pairs)


def test_frequencies_positions_and_cooccurrence(spark):
    rows = random_lists(seed=3, n=30)
    df = spark.createDataFrame(rows, "list_id long, words array<string>")
    occ, lists = Counter(), Counter()
    for _, ws in rows:
        for w in ws or []:
            if w is not None:
                occ[w] += 1
        for w in set(ws or []):
            if w is not None:
                lists[w] += 1
    got = {r["word"]: (r["occurrences"], r["lists"]) for r in W.word_frequencies(df).collect()}
    assert got == {w: (occ[w], lists[w]) for w in occ}

    index = {}
    for i, ws in rows:
        for pos, w in enumerate(ws or []):
            if w is not None:
                index.setdefault((i, w), set()).add(pos)
    got_index = {(r["list_id"], r["word"]): r["positions"] for r in W.word_positions_index(df).collect()}
    assert got_index == {k: sorted(v) for k, v in index.items()}

    pairs = Counter()
    for _, ws in rows:
        ws = ws or []
        for i in range(len(ws)):
            for j in range(i + 1, min(len(ws), i + 4)):
                a, b = ws[i], ws[j]
                if a is not None and b is not None and a != b:
                    pairs[(min(a, b), max(a, b))] += 1
    got_pairs = {(r["word_a"], r["word_b"]): r["n"] for r in W.word_cooccurrence(df, 3).collect()}
    assert got_pairs == dict(pairs)


def test_approximate_counts_are_close(spark):
    rng = random.Random(1)
    rows = [(i, "s1" if i % 2 else "s2", [f"w{rng.randint(0, 3000)}" for _ in range(300)]) for i in range(100)]
    df = spark.createDataFrame(rows, "list_id long, source string, words array<string>")
    exact = {}
    for _, s, ws in rows:
        exact.setdefault(s, set()).update(ws)
    for r in W.approx_distinct_words(df).collect():
        assert abs(r["distinct_words"] - len(exact[r["source"]])) <= 0.05 * len(exact[r["source"]])
    top = W.top_words(df, k=5).collect()
    counts = Counter(w for _, _, ws in rows for w in ws)
    assert [r["approx_count"] for r in top] == [c for _, c in counts.most_common(5)]


def test_tokenize_splits_on_white_space(spark):
    df = spark.createDataFrame([("a  b\tc\nd ",)], "text string")
    assert df.select(W.tokenize(F.col("text")).alias("w")).first()["w"] == ["a", "b", "c", "d"]


def test_shortest_passages_match_brute_force(spark):
    rng, words = random.Random(4), ["the", "of", "a"]
    texts = [" ".join(rng.choice([*words, "The", "of.", "x", "y\t"]) for _ in range(rng.randint(0, 25))) for _ in range(60)]
    rows = [*enumerate(texts), (60, None), (61, "the of"), (62, "a  of\nthe")]
    for wanted in (words, ["of", "the", "of"], ["a"]):
        want = []
        for i, text in rows:
            tokens = (text or "").split()
            spans = [(e - s, s) for s in range(len(tokens)) for e in range(s, len(tokens)) if set(wanted) <= set(tokens[s:e + 1])]
            if spans:
                span, start = min(spans)
                want.append((i, span, start, " ".join(tokens[start:start + span + 1])))
        got = W.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), wanted)
        assert sorted(tuple(r) for r in got.collect()) == want
