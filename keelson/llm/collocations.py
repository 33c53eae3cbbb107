"""Collocations: phrases whose words stand together more often than chance, by dynamic itemset counting.

The texts are cut into pieces at punctuation, hashed word by word and dealt into shards. The shards are scanned in turn, again and
again, and phrases of all lengths are counted in the same scans. A longer phrase is counted from the scan
after both phrases that make it up (all but its last word, all but its first) have reached the threshold,
until it has met every shard once. So most phrases that can't be frequent are never counted, and long ones
needn't wait for a whole pass over the shorter ones.

Tasks learn which phrases have reached the threshold from a sketch of bounded size. It may let phrases through
that haven't: they get true counts of single shards, which can't lift them to the threshold. Each shard counts
once per phrase. Phrases are known by 64-bit hashes while they are counted, and their counts travel as packed arrays,
one per range of hashes; the number of ranges grows with the corpus. At the end only the frequent words are
looked up in the texts; each phrase is put together from the shorter phrase it begins with and its last word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count
from math import log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.arrays import Texts, mix, owners, slices
from keelson.llm.sketch import count_keys, maybe_repeated
from keelson.session import new_run_folder

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
SHARDS = 3
WAITING_KEYS = 1 << 21
WAITING_NAMES = 1 << 20
NAMED_PLACES = 16
RANGE_WORDS = 1 << 21  # words of the corpus per range of hashes
MIN_RANGE_BITS = 8
LATE = 0x20761D6478BD642F  # marks the keys of phrases that became frequent in the last cycle
MIN_SKETCH_BITS, MAX_SKETCH_BITS = 20, 28

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[list(b".,;:!?\n\v\f\r")] = True
_SEPARATES = _ENDS_PIECE.copy()
_SEPARATES[list(b" \t")] = True
_JOIN = np.uint64(0xD1342543DE82EF95)
_LAST = np.uint64(1)  # set in the hash of a word that ends a piece

# A phrase's count in one shard, and its count in all shards flagged in ``seen``. ``last`` is the last scan that met it;
# ``since`` is the first scan that knows it as frequent, or 0.
_FOUND = np.dtype([("phrase", "<u8"), ("head", "<u8"), ("size", "u1"), ("n", "<i8")])
_COUNTED = np.dtype([*_FOUND.descr, ("seen", "<u4"), ("last", "<i4"), ("since", "<i4")])

Known = Callable[[np.ndarray], np.ndarray]


def _hashed_words(texts: Texts, languages: pa.Array) -> np.ndarray:
    """A hash of language and word per word; its lowest bit tells whether a piece ends there."""
    owner = owners(texts.word_bounds)
    pieces = np.cumsum(_ENDS_PIECE[texts.data])[texts.word_starts] + owner
    words = (texts.word_hashes(lower_ascii=True) ^ mix(languages.to_numpy().view(np.uint64))[owner]) & ~_LAST
    return words | np.append(pieces[1:] != pieces[:-1], True)[:len(words)]


def _hash_texts(docs: DataFrame, shards: int) -> DataFrame:
    """(shard, n, words): the ``n`` hashed words of about a megabyte of text per row."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, batch in enumerate(slices(batches, "text"), TaskContext.get().partitionId()):
            words = _hashed_words(Texts(batch.column("text"), _SEPARATES), batch.column("language"))
            yield pa.RecordBatch.from_arrays([pa.array([i % shards], pa.int32()), pa.array([len(words)], pa.int64()),
                                              pa.array([words.tobytes()], pa.binary())], names=["shard", "n", "words"])

    return docs.select("text", "language").mapInArrow(scan, "shard int, n long, words binary")


def _grow(hashed: np.ndarray, known: Known, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per length: places, keys and heads (keys without the last word) of the phrases whose two parts are ``known``,
    and whether they are so too."""
    words, goes_on = hashed & ~_LAST, hashed & _LAST == 0
    at, keys, heads = np.arange(len(words)), words, np.zeros(len(words), dtype=np.uint64)
    for size in range(1, max_words + 1):
        reached = known(keys)
        yield size, at, keys, heads, reached
        begins = np.zeros(len(words) + 1, dtype=bool)
        begins[at[reached]] = True
        longer = np.flatnonzero(reached & begins[at + 1])
        longer = longer[goes_on[at[longer] + size - 1]]
        at, heads = at[longer], keys[longer]
        keys = mix(heads * _JOIN + words[at + size])


def _last_words(phrases: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """The last word's key of each phrase, given the key of what stands before it."""
    x = phrases ^ (phrases >> np.uint64(31)) ^ (phrases >> np.uint64(62))
    x = x * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x = x * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return (x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))) - heads * _JOIN


def _nothing(keys: np.ndarray) -> np.ndarray:
    return np.zeros(len(keys), dtype=bool)


def _unpack(column: pa.ChunkedArray | pa.Array, kind: np.dtype) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(row.as_buffer(), kind) for row in column if row.is_valid)])


def _count_shard(shard: DataFrame, known: Known, late: Known, with_words: bool, max_words: int, range_bits: int) -> DataFrame:
    """(range, found) per task: the phrases of ``shard`` that are being counted, packed by ranges of their keys."""
    limits = np.arange(1 << range_bits, dtype=np.uint64) << np.uint64(64 - range_bits)

    def tally(waiting: list[tuple[np.ndarray, np.ndarray]], size: int) -> pa.RecordBatch:
        keys, heads = (np.concatenate(c) for c in zip(*waiting))
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        found = np.zeros(len(first), _FOUND)
        found["phrase"], found["head"], found["size"] = keys[first], heads[order[first]], size
        found["n"] = np.diff(np.append(first, len(keys)))
        bounds = np.append(np.searchsorted(keys[first], limits), len(first))
        filled = np.flatnonzero(np.diff(bounds))
        return pa.RecordBatch.from_arrays(
            [pa.array(filled, pa.int32()), pa.array([found[bounds[i]:bounds[i + 1]].tobytes() for i in filled], pa.binary())],
            names=["range", "found"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {size: [] for size in range(1, max_words + 1)}
        for row in (row for batch in batches for row in batch.column("words")):
            hashed = np.frombuffer(row.as_buffer(), dtype=np.uint64)
            counted = np.full(len(hashed), with_words)
            for size, at, keys, heads, reached in _grow(hashed, known, max_words):
                own = counted[at]
                waiting[size].append((keys[own], heads[own]))
                newly = np.zeros(len(hashed) + 1, dtype=bool)
                newly[at[reached]] = late(keys[reached])
                counted = newly[:-1] | newly[1:]
                if sum(len(keys) for keys, _ in waiting[size]) >= WAITING_KEYS:
                    yield tally(waiting[size], size)
                    waiting[size] = []
        for size, found in waiting.items():
            if found:
                yield tally(found, size)

    return shard.select("words").mapInArrow(scan, "range int, found binary")


def _merge_counts(scan: int, shards: int, min_count: int, max_words: int) -> Callable[[pa.Table], pa.Table]:
    """Adds what a scan found in its shard to the counts so far, for one range of keys."""
    bit = np.uint32(1 << scan % shards)

    def merge(table: pa.Table) -> pa.Table:
        new = _unpack(table["found"], _FOUND)
        new = new[np.argsort(new["phrase"])]
        old = np.concatenate([_unpack(table[c], _COUNTED) for c in ("frequent", "open")])
        old = old[np.argsort(old["phrase"])]
        first = np.flatnonzero(np.append(True, new["phrase"][1:] != new["phrase"][:-1])[:len(new)])
        n = np.add.reduceat(new["n"], first) if len(new) else new["n"]
        new = new[first]
        at = np.searchsorted(old["phrase"], new["phrase"])
        met = at < len(old)
        met[met] = old["phrase"][at[met]] == new["phrase"][met]
        old["last"][at[met]] = scan
        adds = met.copy()
        adds[met] = old["seen"][at[met]] & bit == 0
        old["n"][at[adds]] += n[adds]
        old["seen"][at[adds]] |= bit
        fresh = np.zeros(int((~met).sum()), _COUNTED)
        for field in ("phrase", "head", "size"):
            fresh[field] = new[field][~met]
        fresh["n"], fresh["seen"], fresh["last"] = n[~met], bit, scan
        counted = np.concatenate([old, fresh])
        counted["since"][(counted["since"] == 0) & (counted["n"] >= min_count)] = scan + 1
        frequent = counted["since"] > 0
        # A phrase that no scan of the last cycle counted has met all shards.
        open_ = ~frequent & (counted["last"] > scan - shards) & (counted["seen"] != (1 << shards) - 1)
        parts = counted["since"][frequent & (counted["size"] < max_words)]
        return pa.table({"range": table["range"][:1], "frequent": pa.array([counted[frequent].tobytes()], pa.binary()),
                         "open": pa.array([counted[open_].tobytes()], pa.binary()), "n_parts": pa.array([len(parts)], pa.int64()),
                         "newest": pa.array([parts.max(initial=0)], pa.int32())})

    return merge


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("id").to_numpy().view(np.uint64)


def _membership(source: DataFrame, n: int, keys_of: Callable[[pa.RecordBatch], np.ndarray] = _ids) -> Callable[[int], Known]:
    """Tests for the ``n`` keys in ``source``, to be used in tasks; they find all of them and, rarely, another one."""
    bits = min(max((32 * n).bit_length(), MIN_SKETCH_BITS), MAX_SKETCH_BITS)

    def twice(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield np.repeat(keys_of(batch), 2)

    sketch = source.sparkSession.sparkContext.broadcast(count_keys(source, twice, bits))
    return lambda tag: lambda found: maybe_repeated(sketch.value, found ^ np.uint64(tag))


def frequent_phrases(hashed: DataFrame, min_count: int, max_words: int, shards: int, folder: str) -> DataFrame:
    """(id, head, size, n) of all phrases that occur ``min_count`` times, with their counts.

    ``hashed`` (shard, n, words) holds the shards 0 to ``shards`` - 1.
    """
    spark = hashed.sparkSession
    n_words = hashed.agg(F.sum("n")).first()[0] or 0
    range_bits = max(MIN_RANGE_BITS, (n_words // RANGE_WORDS).bit_length())
    columns = "range int, frequent binary, open binary, n_parts long, newest int"
    state = spark.createDataFrame([], columns)
    known = late = _nothing
    for scan in count():
        found = _count_shard(hashed.where(F.col("shard") == scan % shards), known, late, scan < shards, max_words, range_bits)
        both = state.select("range", "frequent", "open").unionByName(found, allowMissingColumns=True)
        both.groupBy("range").applyInArrow(_merge_counts(scan, shards, min_count, max_words), columns).write.parquet(f"{folder}/{scan}")
        state = spark.read.parquet(f"{folder}/{scan}")
        n, newest = state.agg(F.sum("n_parts"), F.max("newest")).first()
        # Phrases are still being counted while a part of theirs was reached within the last cycle.
        if scan + 1 >= shards and (newest or 0) + shards <= scan + 1:
            break
        if n:
            def parts(batch: pa.RecordBatch, late_from: int = scan + 2 - shards) -> np.ndarray:
                own = _unpack(batch.column("frequent"), _COUNTED)
                own = own[own["size"] < max_words]
                return np.concatenate([own["phrase"], own["phrase"][own["since"] >= late_from] ^ np.uint64(LATE)])

            tests = _membership(state.select("frequent"), 2 * n, parts)
            known, late = tests(0), tests(LATE)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _unpack(batch.column("frequent"), _COUNTED)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own["phrase"].view(np.int64)), pa.array(own["head"].view(np.int64)), pa.array(own["size"], pa.int32()),
                 pa.array(own["n"])], names=["id", "head", "size", "n"])

    return state.select("frequent").mapInArrow(rows, "id long, head long, size int, n long")


def _name(texts: DataFrame, wanted: list[Known]) -> DataFrame:
    """(id, lang, text) of frequent words, from some of the places where they stand, and, without an id, the number of
    words per language. A word in the first k tests of ``wanted`` is named at one of 4 ** (k - 1) places."""
    fields = [pa.int64(), pa.string(), pa.string(), pa.int64()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), fields)], names=["id", "lang", "text", "words"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named: set[int] = set()
        total = Counter()
        for batch in slices(batches, "text"):
            texts, langs, rows = Texts(batch.column("text"), _SEPARATES), batch.column("lang").to_pylist(), []
            for lang, n in zip(langs, texts.n_words().tolist()):
                total[lang] += n
            keys = _hashed_words(texts, batch.column("language")) & ~_LAST
            at = np.flatnonzero(wanted[0](keys))
            chance = np.random.default_rng(len(keys)).random(len(at))
            for k, more_frequent in enumerate(wanted[1:], 1):
                chosen = (chance < 4.0 ** -k) | ~more_frequent(keys[at])
                at, chance = at[chosen], chance[chosen]
            new, first = np.unique(keys[at].view(np.int64), return_index=True)
            owner = np.searchsorted(texts.word_bounds, at[first], side="right") - 1
            for key, i, doc in zip(new.tolist(), at[first].tolist(), owner.tolist()):
                if key not in named:
                    named.add(key)
                    word = texts.data[texts.word_starts[i]:texts.word_ends[i]].tobytes().lower().decode()
                    rows.append((key, langs[doc], word, None))
            if rows:
                yield batch_of(rows)
            if len(named) >= WAITING_NAMES:
                named = set()
        if total:
            yield batch_of([(None, lang, None, n) for lang, n in total.items()])

    return texts.mapInArrow(scan, "id long, lang string, text string, words long")


def name_words(texts: DataFrame, words: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """(id, lang, text) of ``words`` (id, n), and (lang, n) with each language's number of words.

    A frequent word stands in nearly every task. So each place names its word with a chance that leaves
    ``NAMED_PLACES`` places or more to be expected. A second scan names the few words that were missed, if any.
    """
    spark, names, missing = texts.sparkSession, [], words
    n_words, most = words.agg(F.count("*"), F.max("n")).first()
    levels = 1 + max(0, int(log((most or 1) / NAMED_PLACES, 4)))
    while True:
        marks = F.array(*[F.when(F.col("n") >= (NAMED_PLACES * 4 ** k if k else 0), F.col("id").bitwiseXOR(F.lit(2 * k))) for k in range(levels)])
        tests = _membership(missing.select(F.explode(F.array_compact(marks)).alias("id")), 2 * n_words)
        path = f"{folder}/{len(names)}"
        _name(texts, [tests(2 * k) for k in range(levels)]).write.parquet(path)
        names.append(spark.read.parquet(path))
        missing = missing.join(names[-1], "id", "left_anti")
        levels = 1
        if missing.isEmpty():
            break
    totals = names[0].where("id is null").groupBy("lang").agg(F.sum("words").alias("n"))
    return reduce(DataFrame.unionByName, names).where("id is not null").dropDuplicates(["id"]).select("id", "lang", "text"), totals


def name_phrases(texts: DataFrame, found: DataFrame, max_words: int, folder: str) -> DataFrame:
    """(lang, phrase, size, n) of the phrases ``found`` (id, head, size, n), with their text; size 0 has each language's words."""
    spark = texts.sparkSession
    words, totals = name_words(texts, found.where("size = 1").select("id", "n"), f"{folder}/words")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, heads = (batch.column(c).to_numpy().view(np.uint64) for c in ("id", "head"))
            yield batch.append_column("word", pa.array(_last_words(keys, heads).view(np.int64)))

    longer = found.where("size > 1").select("id", "head", "size", "n").mapInArrow(split, "id long, head long, size int, n long, word long")
    last = words.select(F.col("id").alias("word"), F.col("text").alias("last"))
    found.where("size = 1").join(words, "id").select("id", "lang", F.col("text").alias("phrase"), "size", "n").write.parquet(f"{folder}/phrases-1")
    for size in range(2, max_words + 1):
        begun = spark.read.parquet(f"{folder}/phrases-{size - 1}").select(F.col("id").alias("head"), "lang", F.col("phrase").alias("begin"))
        longer.where(F.col("size") == size).join(begun, "head").join(last, "word").select(
            "id", "lang", F.concat_ws(" ", "begin", "last").alias("phrase"), "size", "n").write.parquet(f"{folder}/phrases-{size}")
    named = spark.read.parquet(*[f"{folder}/phrases-{size}" for size in range(1, max_words + 1)])
    return named.select("lang", "phrase", "size", "n").unionByName(
        totals.select("lang", F.lit(None).cast("string").alias("phrase"), F.lit(0).alias("size"), "n"))


def rank_collocations(counts: DataFrame, top: int, absorb_percent: int = 100) -> DataFrame:
    """Score and rank phrases, given ``counts`` (lang, phrase, size, n) of all frequent ones and of all words (size 0)."""
    phrases = counts.where("size > 0")
    of = phrases.select("lang", "phrase", "n")
    candidates = phrases.where("size > 1").withColumnRenamed("n", "a")
    words = F.split("phrase", " ")

    # A phrase inside a longer one is also inside one that is a single word longer and at least as frequent.
    def part(start: int) -> Column:
        return F.array_join(F.slice(words, F.lit(start), F.col("size") - 1), " ")

    longer = candidates.where("size > 2").select("lang", F.explode(F.array(part(1), part(2))).alias("phrase"), "a").groupBy(
        "lang", "phrase").agg(F.max("a").alias("longer"))
    alone = candidates.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorb_percent * F.col("a")))
    cuts = alone.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("rest"))
    totals = counts.where("size = 0").select("lang", F.col("n").alias("total"))
    cuts = cuts.join(of.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]).join(
        of.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]).join(totals, "lang")
    score = F.expr("cast(1000 as decimal(38,0)) * a * total div (cast(l as decimal(38,0)) * r)")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("lowest")).select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP, shards: int = SHARDS,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``max_words`` words: (lang, rank, phrase, a, l, r, n, score).

    ``a`` counts the phrase, ``l`` and ``r`` the two sides of its weakest cut, ``n`` all words of the language; the score
    is 1000 * a * n / (l * r), rounded down. Phrases that stand almost only inside a longer one are left out.
    A-Z count as a-z. A null language is ``und``; null, empty and word-free texts have no phrases, and repeated
    rows count each time. A table without frequent phrases gives no rows.
    """
    folder = new_run_folder(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("language", F.xxhash64("lang"))
    _hash_texts(texts, shards).write.partitionBy("shard").parquet(f"{folder}/hashed")
    hashed = docs.sparkSession.read.schema("n long, words binary, shard int").parquet(f"{folder}/hashed")
    found = frequent_phrases(hashed, min_count, max_words, shards, f"{folder}/scans")
    counts = name_phrases(texts, found, max_words, f"{folder}/names")
    counts.write.parquet(f"{folder}/counts")
    return rank_collocations(docs.sparkSession.read.parquet(f"{folder}/counts"), top)
