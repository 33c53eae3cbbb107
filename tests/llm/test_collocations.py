"""Collocations against a plain count of all phrases, on made-up texts with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from keelson.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, n long, phrase string, shard int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: set phrases among frequent and rare words, nulls, repeated rows and a very long text."""
    rng = random.Random(11)
    sets = ["New York City hall", "as soon as", "é è ê", "x x x x", "A b c d e f"]
    texts: list[str | None] = [None, "", " .. \n", "one", "far too " * 200_000]
    for _ in range(400):
        own = [rng.choice(["the", "of", "a", "so", "é", f"rare{rng.randrange(500)}", rng.choice(sets)]) for _ in range(rng.randrange(30))]
        texts.append("".join(w + rng.choice([" ", "  ", "\t", " ", ", ", ".", "\n"]) for w in own))
    made = [(i, t, rng.choice(["en", "en", "en", None, "und", "fr"]), 1, "clash", 2) for i, t in enumerate(texts)]
    return made + made[50:60]


def brute(rows: list[tuple], min_count: int, top: int, percent: int = 100) -> list[tuple]:
    count, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                count.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    frequent = {key: n for key, n in count.items() if n >= min_count and len(key[1]) > 1}
    hidden = set()
    for (lang, words), n in frequent.items():
        for size in range(2, len(words)):
            hidden |= {(lang, words[i:i + size]) for i in range(len(words) - size + 1)
                       if 100 * n >= percent * count[lang, words[i:i + size]]}
    scored = []
    for (lang, words), a in frequent.items():
        if (lang, words) not in hidden:
            cuts = [(count[lang, words[:k]], count[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * total[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            scored.append((lang, -score, -a, " ".join(words).encode(), left, right, total[lang]))
    out, place = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(scored):
        place[lang] += 1
        if place[lang] <= top:
            out.append((lang, place[lang], phrase.decode(), -a, left, right, n, -score))
    return out


@pytest.mark.parametrize("shards, min_count, top", [(3, 20, 2000), (1, 20, 5), (4, 7, 30)])
def test_collocations(spark, rows, shards, min_count, top):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = collocations(docs, min_count=min_count, top=top, shards=shards)
    assert sorted(tuple(r) for r in got.collect()) == brute(rows, min_count, top)


def test_no_phrase_is_frequent(spark):
    docs = spark.createDataFrame([(1, "a b c", "en")], "doc_id long, text string, lang string")
    assert collocations(docs).collect() == []
    assert collocations(docs.limit(0)).collect() == []


def test_words_missed_at_first_get_their_names(spark, rows, monkeypatch):
    monkeypatch.setattr("keelson.llm.collocations.NAMED_PLACES", 0.25)
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), min_count=7)
    assert sorted(tuple(r) for r in got.collect()) == brute(rows, 7, 2000)
