"""N-gram Jaccard join: groups of documents whose word shingles overlap, found without loss.

1. Blocking. The shingles of a document are dealt by hash into so many parts that two linked documents
   must agree in several whole parts (their sets differ in fewer places than there are parts).
   Documents of similar size meet under the hashes of their parts. Before anything is shuffled, a
   count-min sketch drops hashes that only one document has. A document left with fewer hashes than a
   link takes has none to send, so sharing a passage alone brings few documents together.
2. Clusters. Documents that agree in a part form clusters; linked documents are always in one cluster.
3. Signature trees. The texts of a cluster meet in one task, where a dual tree traversal compares
   exact shingle sets. A large cluster is split into chunks that share some common members. Of its
   documents, those that agree in a part and are still in different groups then meet once more, block by
   block, so that no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.arrays import Texts, mix, owners, range_hashes, slices
from keelson.llm.components import connected_components, smallest_linked
from keelson.llm.signature_tree import link_sets
from keelson.llm.sketch import count_keys, maybe_repeated
from keelson.session import cut_lineage

SHINGLE_WORDS = 4
MIN_PERCENT = 85
FLUSH_KEYS = 1 << 21
CHUNK_BYTES = 8 << 20
CHUNK_DOCS = 4000
SHARED_DOCS = 64
SPARE = 4
MEMBER_BITS = 25


def shingle_sets(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each, and the bounds of each text.

    A text with fewer than ``n`` words has its whole word sequence as its only shingle.
    """
    bounds, words = texts.word_bounds, texts.word_hashes(lower_ascii=True)
    owner = owners(bounds)
    ends = np.minimum(np.arange(len(owner)) + n, bounds[1:][owner])
    starts = np.arange(len(owner))
    whole = (ends - starts == n) | (starts == bounds[:-1][owner])
    owner, hashes = owner[whole], range_hashes(words, starts[whole], ends[whole])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def size_classes(percent: int, largest: int) -> np.ndarray:
    """First sizes of classes so wide that linked sets are in the same or in adjacent ones."""
    first = [1]
    while first[-1] <= largest:
        first.append(max(first[-1] + 1, -(-100 * first[-1] // percent)))
    return np.array(first + [-(-100 * first[-1] // percent) + 1], dtype=np.int64)


def part_keys(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys under which each set meets all sets linked with it, the group of each key, and per group the
    least number of its keys that a linked set has too.

    Level L joins sets of class L - 1 with those of class L - 1 or L, so every set has keys in two levels.
    Of n sets, set i has the groups i and n + i, one for each level.
    """
    sizes = np.diff(bounds)
    owner = owners(bounds)
    first = size_classes(percent, int(sizes.max(initial=1)))
    size_class = np.searchsorted(first, sizes, side="right") - 1
    keys, groups, least = [], [], []
    for number, level in enumerate((size_class, size_class + 1)):
        smaller = first[level] - 1
        differ = (100 - percent) * (smaller + 100 * smaller // percent) // (100 + percent)
        spare = 2 + differ // SPARE  # linked sets agree in so many parts at least
        parts = differ + spare
        part = ((hashes >> np.uint64(40)).astype(np.int64) * parts[owner]) >> 24
        new = np.ones(len(owner), dtype=bool)
        new[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
        at = np.flatnonzero(new)
        sums = np.add.reduceat(mix(hashes), at) if len(at) else np.zeros(0, np.uint64)
        of, part = owner[at], part[at]
        # Empty parts are left out, unless they alone may be what linked sets agree in.
        empty_parts = parts - np.bincount(of, minlength=len(sizes))
        least.append(np.maximum(spare - empty_parts, 1))
        for i in np.flatnonzero((empty_parts >= spare) & (sizes > 0)).tolist():
            empty = np.setdiff1d(np.arange(parts[i]), part[of == i])
            of, part = np.append(of, np.full(len(empty), i)), np.append(part, empty)
            sums = np.append(sums, np.zeros(len(empty), np.uint64))
        keys.append(mix(sums + mix((level[of] << 32 | part).astype(np.uint64))))
        groups.append(of + number * len(sizes))
    return np.concatenate(keys), np.concatenate(groups), np.concatenate(least)


def shared_keys(sketch: np.ndarray, keys: np.ndarray, groups: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys, with their groups, that other documents may have too, of groups with enough of them for a link."""
    again = maybe_repeated(sketch, keys)
    keys, groups = keys[again], groups[again]
    enough = (np.bincount(groups, minlength=len(least)) >= least)[groups]
    return keys[enough], groups[enough]


def first_keys(keys: np.ndarray, groups: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest keys of each group, so many that groups with ``least`` common keys still have one in common."""
    order = np.lexsort((keys, groups))
    keys, groups = keys[order], groups[order]
    left = np.searchsorted(groups, groups, side="right") - np.arange(len(groups))
    kept = left >= least[groups]
    return keys[kept], groups[kept]


def _settle(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Per distinct key one id that stands for its documents, and, without a key, which id stands for a document.

    Documents that a task has seen together are known by the smallest id of their group, so that each of
    them adds a single link, however many keys it shares.
    """
    keys, ids = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    members, groups = smallest_linked(ids, ids[np.flatnonzero(new)][np.cumsum(new) - 1])
    keys, firsts = keys[new], groups[np.searchsorted(members, ids[new])]
    own = members != groups
    n, m = len(keys), int(own.sum())
    key = np.concatenate([keys, mix(members[own].astype(np.uint64))]).view(np.int64)
    return pa.RecordBatch.from_arrays([
        pa.array(key), pa.array(np.concatenate([firsts, members[own]])),
        pa.array(np.concatenate([firsts, groups[own]]), mask=np.repeat([True, False], [n, m]))], names=["key", "id", "with"])


def clusters(source: DataFrame, n: int, percent: int) -> tuple[DataFrame, Broadcast]:
    """(id, component) of the documents of ``source`` (id, text) that agree in a part with another one,
    and the sketch of the parts' keys."""
    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slices(batches, "text"):
            yield part_keys(*shingle_sets(Texts(batch.column("text")), n), percent)[0]

    sketch = source.sparkSession.sparkContext.broadcast(count_keys(source, keys_of))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in slices(batches, "text"):
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            keys, groups, least = part_keys(*shingle_sets(Texts(batch.column("text")), n), percent)
            keys, groups = first_keys(*shared_keys(sketch.value, keys, groups, least), least)
            waiting.append((keys, ids[groups % len(ids)]))
            size += len(keys)
            if size >= FLUSH_KEYS:
                yield _settle(waiting)
                waiting, size = [], 0
        if size:
            yield _settle(waiting)

    rows = source.mapInArrow(meet, "key long, id long, with long")
    smallest = F.min(F.when(F.col("with").isNull(), F.col("id"))).over(Window.partitionBy("key"))
    met = rows.withColumn("b", F.coalesce("with", smallest))
    return connected_components(met.select(F.col("id").alias("a"), "b")), sketch


def _rows_of(source: DataFrame, ids: DataFrame) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A filter for batches of ``source``: rows with an id in ``ids``, and a few others, found by a small sketch."""
    def twice(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield np.repeat(batch.column("id").to_numpy().view(np.uint64), 2)

    sketch = source.sparkSession.sparkContext.broadcast(count_keys(ids.select("id"), twice, MEMBER_BITS))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.filter(pa.array(maybe_repeated(sketch.value, batch.column("id").to_numpy().view(np.uint64))))
            if len(found):
                yield found

    return wanted


def _texts_of(source: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``source`` with an id in ``ids``, and a few others, found without a shuffle."""
    return source.where("id is not null").mapInArrow(_rows_of(source, ids), "id long, text string")


def _keys_of(source: DataFrame, ids: DataFrame, sketch: Broadcast, n: int, percent: int) -> DataFrame:
    """(id, level, least, bytes, keys) of the parts that documents in ``ids`` may share with others.

    A linked document shares ``least`` keys of the level, or more. All keys of a level are one row, so that
    a long document costs later joins no more rows than a short one.
    """
    wanted = _rows_of(source, ids)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(wanted(batches), "text"):
            texts = Texts(batch.column("text"))
            found, groups, least = part_keys(*shingle_sets(texts, n), percent)
            found, groups = shared_keys(sketch.value, found, groups, least)
            found = found[np.argsort(groups, kind="stable")].view(np.int64)
            own, sizes = np.unique(groups, return_counts=True)
            level, sets = np.divmod(own, len(texts))
            bounds = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(sets)), pa.array(level), pa.array(least[own]),
                pa.array(np.diff(texts.bounds)[sets]), pa.ListArray.from_arrays(bounds, pa.array(found))],
                names=["id", "level", "least", "bytes", "keys"])

    return source.where("id is not null").mapInArrow(keys, "id long, level long, least long, bytes long, keys array<long>")


def _rarest_keys(parts: DataFrame) -> DataFrame:
    """Of ``parts`` (id, level, key, least, label, ...), what documents with different labels need to meet.

    Linked documents with different labels share ``least`` keys that have several labels. So they still share
    one when each document leaves out all but one of so many, its most frequent ones.
    """
    spread = parts.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("times"))
    own = Window.partitionBy("id", "level")
    return parts.join(spread.where("low <> high").select("key", "times"), "key").withColumn(
        "left", F.row_number().over(own.orderBy(F.desc("times"), F.desc("key")))).where("left >= least").drop("left", "times")


def _linked(rows: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) within each (cluster, chunk) of ``rows`` (id, text, label, cluster, chunk)."""
    def link(table: pa.Table) -> pa.Table:
        ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
        sets = []
        for batch in slices(iter(table.select(["text"]).combine_chunks().to_batches()), "text"):
            hashes, bounds = shingle_sets(Texts(batch.column("text")), n)
            sets += [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        # Equal sets are one set for the tree.
        known: dict[bytes, int] = {}
        same = np.array([known.setdefault(s.tobytes(), i) for i, s in enumerate(sets)])
        distinct = np.unique(same)
        joined = link_sets([sets[i] for i in distinct], labels[distinct], percent)
        return pa.table({"a": ids, "b": joined[np.searchsorted(distinct, same)]})

    return rows.groupBy("cluster", "chunk").applyInArrow(link, "a long, b long")


def _block_pairs(is_main: Column) -> Column:
    """The chunks of a document when each pair of blocks has one, except for pairs of main blocks.

    Documents with the main label of their cluster form ``mains`` blocks, all others ``others`` blocks.
    """
    mains, others = F.col("mains"), F.col("others")
    block = F.pmod(F.xxhash64("id"), F.when(is_main, mains).otherwise(others))
    main_blocks, other_blocks = F.sequence(F.lit(0).cast("long"), mains - 1), F.sequence(F.lit(0).cast("long"), others - 1)
    among_others = F.transform(F.filter(other_blocks, lambda b: b != block),
                               lambda b: others * (mains + F.least(b, block)) + F.greatest(b, block))
    return F.when(is_main, F.transform(other_blocks, lambda b: b * mains + block)).otherwise(
        F.concat(F.transform(main_blocks, lambda b: block * mains + b), among_others))


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Two documents are linked when they share ``percent`` of the union of their shingles; A-Z count as
    a-z. Ids are whole numbers and identify the documents; rows with a null id are left apart, and so
    are documents without words. Repeated rows get the same result.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    near, sketch = clusters(source.where("id is not null"), shingle_words, percent)
    near = near.withColumnRenamed("component", "cluster")
    members = cut_lineage(source.select("id", F.octet_length("text").alias("bytes")).join(near, "id").dropDuplicates(["id"]))
    chunks = F.ceil(F.greatest(F.count("*") / CHUNK_DOCS, F.sum("bytes") / CHUNK_BYTES)).cast("int")
    sizes = cut_lineage(members.groupBy("cluster").agg(F.count("*").alias("docs"), chunks.alias("chunks")))

    shared = F.pmod(F.xxhash64("id", F.lit(1)), F.ceil(F.col("docs") / SHARED_DOCS)) == 0
    own = F.array(F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
    placed = cut_lineage(members.join(sizes, "cluster").select("id", F.col("id").alias("label"), "cluster", F.explode(
        F.when(shared, F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(own)).alias("chunk")))
    links = cut_lineage(_linked(_texts_of(source, placed).join(placed, "id"), shingle_words, percent))
    groups = connected_components(links)

    large = sizes.where("chunks > 1")
    if not large.isEmpty():
        # Whoever is linked shares a part: only parts whose documents are in different groups are left.
        known = cut_lineage(members.join(large, "cluster").join(groups, "id", "left").select(
            "id", F.coalesce("component", "id").alias("label")))
        parts = _keys_of(source, known, sketch, shingle_words, percent).dropDuplicates(["id", "level"]).join(known, "id")
        parts = cut_lineage(parts.select("id", "level", "least", "bytes", "label", F.explode("keys").alias("key")))
        parts = cut_lineage(_rarest_keys(parts).withColumnRenamed("key", "cluster"))
        mixed = parts.groupBy("cluster").agg(
            F.min("label").alias("main"), F.max("label").alias("other"), chunks.alias("chunks"), F.count("*").alias("docs"),
            F.bit_xor(F.xxhash64("id")).alias("who"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("check")).where("main <> other")
        # Similar documents agree in many parts: those that meet in several parts meet once.
        mixed = cut_lineage(mixed.groupBy("docs", "who", "check").agg(
            F.min("cluster").alias("cluster"), F.first("main").alias("main"), F.first("chunks").alias("chunks"))
            .select("cluster", "main", "chunks"))
        is_main = F.col("label") == F.col("main")

        def blocks(of: Column) -> Column:
            docs, size = F.count(F.when(of, 1)), F.coalesce(F.sum(F.when(of, F.col("bytes"))), F.lit(0))
            return F.greatest(F.ceil(F.greatest(2 * docs / CHUNK_DOCS, 2 * size / CHUNK_BYTES)), F.lit(1)).cast("long")

        # Two blocks fill a chunk. Clusters that fit into one chunk stay whole.
        cut = parts.join(mixed.where("chunks > 1"), "cluster").groupBy("cluster").agg(
            blocks(is_main).alias("mains"), blocks(~is_main).alias("others"))
        mixed = mixed.join(cut, "cluster", "left").fillna(1, ["mains", "others"])
        placed = cut_lineage(parts.join(mixed, "cluster").select("id", "label", "cluster", F.explode(_block_pairs(is_main)).alias("chunk")))
        if not placed.isEmpty():
            links = links.unionByName(_linked(_texts_of(source, placed).join(placed, "id"), shingle_words, percent))
            groups = connected_components(links)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n = np.diff(shingle_sets(Texts(batch.column("text")), shingle_words)[1])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n, pa.int64())], names=["id", "n_shingles"])

    return source.mapInArrow(count, "id long, n_shingles long").join(groups, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
