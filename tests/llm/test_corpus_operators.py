"""Corpus operators against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelson.llm import shingle_join, suffix_dedup
from keelson.llm.arrays import Texts
from keelson.llm.exact_dedup import exact_duplicates
from keelson.llm.mixing import mix_sources
from keelson.llm.packing import CachedEncoder, pack_documents, pack_lengths
from keelson.llm.passage_dedup import remove_repeated_passages
from keelson.llm.quality_model import score_quality
from keelson.llm.quality_rules import apply_quality_rules, at_most
from keelson.llm.secret_scan import dictionary, find_candidates, scan_secrets
from keelson.llm.sharding import longest_first, shard_documents
from keelson.llm.shingle_join import similar_documents
from keelson.llm.suffix_dedup import remove_repeated_strings, repeated_starts
from keelson.llm.text_metrics import METRICS, text_metrics

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, id string, label int"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, nulls, empty and long ones."""
    rng = random.Random(3)
    base = [[rng.choice(["ab", "Cd", "é", "f", "gh!", "#i", "j", "K", "lmn", "o"]) for _ in range(rng.choice([0, 1, 2, 3, 5, 9, 30, 80]))]
            for _ in range(25)]
    texts: list[str | None] = [None, "", " ", "\n\n", "a  b", "x " * 3000]
    for _ in range(250):
        own = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2])):
            if own:
                own[rng.randrange(len(own))] = rng.choice("abXYZ")
        texts.append(rng.choice([" ", "\n", "  "]).join(own + rng.choice([[], [], base[-1]])))
    return [(i * 3 + 1, t, rng.choice(["en", None]), rng.choice(["a", "b/c", None]), 1, "clash", 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("weak_hash", [False, True])
def test_exact_duplicates(docs, rows, weak_hash):
    options = {"block_hash": lambda b: F.xxhash64(b) % 5} if weak_hash else {}
    got = by_id(exact_duplicates(docs, block_bytes=16, **options))
    lower = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for i, t, *_ in rows}
    size, last = Counter(lower.values()), {t: i for i, t in sorted(lower.items())}
    for i, text in lower.items():
        assert tuple(got[i])[1:] == (last[text], size[text], last[text] == i, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("chunk_docs", [4000, 10])
def test_similar_documents(docs, rows, monkeypatch, chunk_docs):
    monkeypatch.setattr(shingle_join, "CHUNK_DOCS", chunk_docs)
    monkeypatch.setattr(shingle_join, "SHARED_DOCS", 2)
    sets = {}
    for i, text, *_ in rows:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if b > a and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                keep, drop = sorted((group[a], group[b]))
                group = {k: keep if g == drop else g for k, g in group.items()}
    got = by_id(similar_documents(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_texts_of_one_template_meet_in_bounded_chunks(spark, monkeypatch):
    """Texts just too different to be linked still meet pair by pair, but never all in one task."""
    rng, seen, linked = random.Random(5), [], shingle_join._linked
    template = [f"w{k}" for k in range(100)]
    texts = []
    for i in range(200):
        own = list(template)
        for k in rng.sample(range(100), 3):
            own[k] = f"own{i}"
        texts.append((i, " ".join(own)))

    def watched(placed, *options):
        seen.append(placed.groupBy("cluster", "chunk").agg(F.collect_set("id").alias("ids")).collect())
        return linked(placed, *options)

    monkeypatch.setattr(shingle_join, "CHUNK_DOCS", 20)
    monkeypatch.setattr(shingle_join, "SHARED_DOCS", 2)
    monkeypatch.setattr(shingle_join, "_linked", watched)
    got = by_id(similar_documents(spark.createDataFrame(texts, "doc_id long, text string")))
    sets = [{tuple(w[k:k + 4]) for k in range(97)} for w in (t.split() for _, t in texts)]
    close = [(a, b) for a in range(200) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert all(got[a]["component_id"] == got[b]["component_id"] for a, b in close)
    assert len({r["component_id"] for r in got.values()}) >= 200 - len(close)
    assert len(seen) == 2 and max(len(r["ids"]) for r in seen[1]) <= 40


def test_repeated_passages(docs, rows):
    first, got = {}, by_id(remove_repeated_passages(docs, window=7))
    for i, text, *_ in sorted(rows):
        w = words(text)
        gone = set()
        for k in range(len(w) - 6):
            if first.setdefault(tuple(w[k:k + 7]), i) < i:
                gone |= set(range(k, k + 7))
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), len(gone))
        assert got[i]["kept"] == " ".join(x for k, x in enumerate(w) if k not in gone)


@pytest.mark.parametrize("frequent_strings", [1 << 23, 60, 1])
def test_repeated_strings(docs, rows, monkeypatch, frequent_strings):
    monkeypatch.setattr(suffix_dedup, "FREQUENT_STRINGS", frequent_strings)
    seen, got = set(), by_id(remove_repeated_strings(docs, length=25))
    for i, text, *_ in sorted(rows):
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 24):
            if data[k:k + 25] in seen:
                gone |= set(range(k, k + 25))
            seen.add(data[k:k + 25])
        assert (got[i]["n_removed"], got[i]["n_spans"]) == (len(gone), sum(k - 1 not in gone for k in gone))
        assert bytes(got[i]["kept"]) == bytes(b for k, b in enumerate(data) if k not in gone)


def test_long_repeated_strings(spark):
    """Strings of the usual length, repeated with edits around them; the letters are made up for the test."""
    rng, seen = random.Random(3), set()
    parts = ["".join(rng.choice("ab c") for _ in range(rng.randint(60, 260))) for _ in range(12)] + ["a" * 150, "ab" * 90, "é" * 70]
    texts = [(i, "".join(rng.choice(parts)[rng.randrange(30):] for _ in range(4))) for i in range(80)]
    got = by_id(remove_repeated_strings(spark.createDataFrame(texts, "doc_id long, text string").repartition(5)))
    for i, text in texts:
        data, gone = text.encode(), set()
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone |= set(range(k, k + 100))
            seen.add(data[k:k + 100])
        assert bytes(got[i]["kept"]) == bytes(b for k, b in enumerate(data) if k not in gone)


def test_short_shared_phrases_are_not_compared(spark):
    """Texts that share a phrase much shorter than a string can't repeat one another, and stay out of the comparison."""
    texts = [(i, hashlib.sha512(b"a%d" % i).hexdigest() + "the phrase of all texts" + hashlib.sha512(b"b%d" % i).hexdigest())
             for i in range(500)]
    docs = spark.createDataFrame(texts, "id long, text string").withColumn("twin", F.lit(0).cast("long"))
    assert suffix_dedup.open_stretches(docs, 100, 20).count() == 0


def test_frequent_phrase_is_spread(spark, monkeypatch):
    """A phrase that all texts have, each with its own surroundings, doesn't bring them into one group."""
    monkeypatch.setattr(suffix_dedup, "FREQUENT_STRINGS", 1000)
    texts = [(i, hashlib.sha256(b"a%d" % i).hexdigest() + "the phrase of all texts" + hashlib.sha256(b"b%d" % i).hexdigest())
             for i in range(500)]
    stretches = suffix_dedup.open_stretches(spark.createDataFrame(texts, "id long, text string").withColumn("twin", F.lit(0).cast("long")), 60, 20)
    largest = stretches.groupBy("key").agg(F.sum(F.octet_length("stretch")).alias("bytes")).agg(F.max("bytes")).first()[0]
    assert 0 < largest < 5000


@pytest.mark.parametrize("partitions", [1, 6])
def test_texts_without_id_are_told_apart(spark, partitions):
    """Of two texts without id that share a passage one keeps it, and a third loses nothing."""
    shared, other = (" ".join(f"{c}{k}" for k in range(20)) for c in "so")
    texts = [shared + " x", shared + " y", other]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string").repartition(partitions)
    for result in (remove_repeated_passages(docs, window=20), remove_repeated_strings(docs, length=len(shared))):
        rows = result.collect()
        kept = sorted(bytes(r["kept"]).decode().strip() if isinstance(r["kept"], (bytes, bytearray)) else r["kept"] for r in rows)
        assert kept in (sorted([texts[0], "y", other]), sorted(["x", texts[1], other])) and {r["doc_id"] for r in rows} == {None}


@pytest.mark.parametrize("partitions", [1, 6])
def test_repeated_rows_keep_their_strings(spark, partitions):
    text = "".join(map(chr, range(40, 120)))
    rows = [(1, text), (1, text), (2, "<" + text), (2, "<" + text), (3, text[::-1] * 2), (3, text[::-1] * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    got = sorted((r["doc_id"], bytes(r["kept"]).decode()) for r in remove_repeated_strings(docs, length=25).collect())
    assert got == sorted([(1, text), (2, "<"), (3, text[::-1])] * 2)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 100])
def test_suffix_shards(shard_bytes):
    rng, seen = random.Random(1), set()
    stretches = [bytes(rng.choice(b"ab\0") for _ in range(rng.randint(9, 60))) for _ in range(30)]
    for stretch, got in zip(stretches, repeated_starts(stretches, 9, shard_bytes)):
        want = []
        for k in range(len(stretch) - 8):
            want.append(stretch[k:k + 9] in seen)
            seen.add(stretch[k:k + 9])
        assert got.tolist() == want


def test_text_metrics(docs, rows):
    got = {r["id"]: r for r in text_metrics(docs, "doc_id", "text").collect()}
    for i, text, *_ in rows:
        w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        windows = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        again = {j for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for j in range(k, k + 3)}
        assert [got[i][m] for m in METRICS] == [len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                                len(lines), len(lines) - len(set(lines)), len(again)]


def test_quality_rules_keep_good_and_reject_bad(spark):
    rng = random.Random(2)
    texts = [(i, " ".join(f"w{rng.randrange(10 ** 5)}" + "#" * (i % 10 == 0) for _ in range(60)), "en") for i in range(1500)]
    docs = spark.createDataFrame(texts + [(-1, None, None)], "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
    assert {i for i, r in by_id(apply_quality_rules(docs, labels)).items() if r["kept"]} == {i for i in range(1500) if i % 10}
    unproved = apply_quality_rules(docs, labels.where("doc_id < 50"))  # too few labels to reject anything
    assert unproved.where("kept").count() == 1500
    assert abs(at_most(1, 10, 0.1) - (0.9 ** 10 + 10 * 0.1 * 0.9 ** 9)) < 1e-12


def test_mixing(docs, rows):
    got = by_id(mix_sources(docs))
    size = {i: len(words(t)) for i, t, *_ in rows}
    for source in ("a", "b/c", None):
        ids = [r[0] for r in rows if r[3] == source]
        total, target = sum(size[i] for i in ids), got[ids[0]]["target"]
        assert all(got[i]["taken"] in {k * size[i] for k in range(4)} for i in ids)
        assert abs(sum(got[i]["taken"] for i in ids) - target) <= max(size[i] for i in ids)
        assert got[ids[0]]["source_size"] == total and target <= 3 * total + 1e-6
    assert abs(sum({r[3]: got[r[0]]["target"] for r in rows}.values()) - sum(size.values())) < 1e-3


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, capacity = Tokenizer.from_file(path), 64
    pieces, sequences = {}, {}
    for r in pack_documents(docs, path, capacity).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids) and all(r["length"] == capacity for r in own[1:])
        assert all(zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) == r["ids_crc32"] for r in own)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity


def test_added_tokens_keep_their_ids():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["one two", "", "a <|endoftext|> b", "<|endoftext|>", None, "cut <|endof", "text|> here", "é  x<|endoftext|>\n"]
    ids, bounds = CachedEncoder(path).encode(Texts(pa.array(texts, pa.string())))
    plain = Tokenizer.from_file(path)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [
        plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_pack_lengths_holds_every_item():
    rng = random.Random(1)
    for _ in range(100):
        lengths = Counter(rng.randint(1, 20) for _ in range(rng.randint(0, 60)))
        packed = Counter()
        for items, copies in pack_lengths(lengths, 20):
            assert sum(items) <= 20
            packed.update({s: n * copies for s, n in Counter(items).items()})
        assert packed == lengths


def test_sharding(docs, rows):
    got = by_id(shard_documents(docs, 3))
    assert len({(r[1] or "", got[r[0]]["shard"]) for r in rows}) == len({r[1] or "" for r in rows})
    for shard in range(3):
        slots = sorted(r["slot"] for r in got.values() if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert longest_first([(5, "a"), (4, "b"), (3, "c"), (3, "d")], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_quality_model_on_held_out_texts(spark):
    texts = [(i, " ".join(["ab#" if i % 4 == 0 else "abc"] * (20 + i % 30))) for i in range(200)] + [(-1, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.where("doc_id between 0 and 99").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    got = by_id(score_quality(docs, labels))
    assert all((got[i]["score"] >= 0.5) == (i % 4 != 0) for i in range(100, 200)) and 0 <= got[-1]["score"] <= 1


def test_secret_scan(spark):
    # All credentials are made up for this test.
    lines = [(i, f"see it {'token =' if i % 2 else 'commit'} {hashlib.sha1(str(i).encode()).hexdigest()} end", "p") for i in range(80)]
    docs = spark.createDataFrame(lines + [(-1, None, None), (-2, "plain", "p")], "doc_id long, text string, source string")
    assert find_candidates(docs).count() == 80
    labelled = spark.createDataFrame([(i, 0, i % 2) for i in range(40)], "id long, place int, is_secret int")
    got = by_id(scan_secrets(docs, labelled))
    assert all(got[i]["is_secret"] == (i % 2 == 1) for i in range(40, 80))


def test_assigned_values_are_candidates(spark):
    # All credentials are made up for this test.
    texts = {"password = hunter": ["hunter"], "PASSWORD=Tr0ub4dor&3!xyz@q end": ["Tr0ub4dor&3!xyz@q"],
             '{"api_key": "only letters here", "n": 1}': ["only letters here"], "pwd := 'a b$c' x": ["a b$c"],
             "secret: p@ss, token => abc": ["p@ss,", "abc"], "0123456789abcdef0/token=a!b": ["0123456789abcdef0/", "a!b"],
             "id=12345678901234 key": ["id=12345678901234"], "see 0123456789abKey==": ["0123456789abKey=="],
             "plain words: nothing here = x": [], "password =": []}
    docs = spark.createDataFrame([(i, t, "p") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {}
    for r in find_candidates(docs).orderBy("id", "place").collect():
        found.setdefault(r["id"], []).append(r["value"])
    assert [found.get(i, []) for i in range(len(texts))] == list(texts.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [exact_duplicates(docs), similar_documents(docs), remove_repeated_passages(docs), remove_repeated_strings(docs),
               mix_sources(docs), shard_documents(docs, 3), apply_quality_rules(docs, labels), score_quality(docs, labels),
               pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
               scan_secrets(docs, spark.createDataFrame([], "id long, place int, is_secret int"))]
    assert [r.count() for r in results] == [0] * len(results)


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sets_share_a_sent_key(percent):
    """Pairs just similar enough, of any size, still meet after each set leaves out its last keys."""
    rng = np.random.default_rng(7)
    for size in [1, 2, 5, 9, 10, 11, 30, 100, 333, 1000, 3000] * 8:
        other = int(rng.integers(-(-percent * size // 100), size + 1))
        common = min(other, -(-percent * (size + other) // (100 + percent)))
        tokens = rng.integers(0, 1 << 64, size + other - common, dtype=np.uint64)
        a, b = np.sort(tokens[:size]), np.sort(tokens[size - common:])
        keys, groups, least = shingle_join.part_keys(np.concatenate([a, b]), np.array([0, size, size + other]), percent)
        sent, groups = shingle_join.first_keys(keys, groups, least)
        assert set(sent[groups % 2 == 0]) & set(sent[groups % 2 == 1])


def test_secret_scan_learns_from_other_texts(spark):
    """Judged lines train the forest only; the scanned texts alone are reported. All values are made up for the test."""
    def line(i):
        value = hashlib.sha1(str(i).encode()).hexdigest()
        return f'token = "{value}"' if i % 2 else f"commit {value}"

    schema = "doc_id long, text string, source string"
    judged = spark.createDataFrame([(i, line(i), "") for i in range(60)], schema)
    docs = spark.createDataFrame([(i, f"some words\n{line(i + 100)}\nand more", None) for i in range(10)] + [(10, None, "x")], schema)
    labelled = spark.createDataFrame([(i, 0, i % 2) for i in range(60)], "id long, place int, is_secret int")
    got = {r["doc_id"]: r["is_secret"] for r in scan_secrets(docs, labelled, labelled_docs=judged).collect()}
    assert got == {i: i % 2 == 1 for i in range(10)}


def test_dictionary_takes_a_share_of_all_words(spark):
    docs = spark.createDataFrame([("the the the cat",), ("the rare one one",)] * 2 + [(None,)], "text string")
    assert {r[0] for r in dictionary(docs, min_share=0.3).collect()} == {"the"}
    assert {r[0] for r in dictionary(docs.limit(2), min_share=0.0).collect()} == {"the", "one"}
