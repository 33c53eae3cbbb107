"""Ranked search against scoring every document for every item, on made-up texts with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from keelson.llm.ranked_search import search_documents


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts, many with equal bags of words, with nulls, ties, repeated rows and a very long text."""
    rng = random.Random(5)
    vocabulary = ["Ab", "c1", "É", "dé", "e", "_", "f-g", "h", "ij", "K", "ß", "日本"]
    texts: list[str | None] = [None, "", "!?", "ab " * 400_000]
    for _ in range(300):
        own = [rng.choice(vocabulary) for _ in range(rng.choice([0, 1, 3, 3, 12]))]
        texts += [" ".join(own), ", ".join(reversed(own))]
    made = [(i * 7 % 1009, t, 1, "clash") for i, t in enumerate(texts)]
    return made + made[100:110]


ITEMS = [(1, "ab c1!"), (2, "É É é"), (3, "nowhere"), (4, None), (5, ""), (6, "ab, h, ij k dé e g 日本"), (None, "h"), (7, "e"), (7, "K")]


@pytest.mark.parametrize("block_terms", [1 << 15, 3])
def test_search(spark, rows, block_terms):
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int, item_id string").repartition(4)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = [tuple(r) for r in search_documents(docs, items, block_terms=block_terms).collect()]

    bags = [(i, Counter(terms(t)), len(terms(t))) for i, t, *_ in rows]
    n_docs, n_terms = sum(n > 0 for *_, n in bags), sum(n for *_, n in bags)
    df = Counter(t for _, bag, _ in bags for t in bag)
    want = []
    for item in {i for i, _ in ITEMS}:
        own = {t for i, text in ITEMS if i == item for t in terms(text)}
        scores = []
        for i, bag, n in bags:
            m = 10 + 90 * n * n_docs // n_terms
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (
                10 ** 9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in own if t in bag), i))
        want += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:10])]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, None), (2, "..")], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert search_documents(docs, items).collect() == []
    assert search_documents(docs.limit(0), items).collect() == []
    assert search_documents(docs, items.limit(0)).collect() == []
