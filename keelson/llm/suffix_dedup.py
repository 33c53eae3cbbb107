"""Removal of repeated byte strings with suffix arrays.

Every byte that lies in a string of ``length`` bytes which also starts earlier, in a document with a
smaller id or further up in the same one, is removed.

1. Selection. Each such string is known by the smallest hash of the short runs inside it. A count-min
   sketch tells which strings may occur again: it counts that run together with the text on one side of
   it, which also lies within the string. Stretches of neighbouring strings with one key are cut out of
   the texts. A task settles equal stretches among its own documents first.
   A sample shows which keys too many strings have for one task. Strings with such a key are cut out one
   by one instead, and each is spread by the hash of all its bytes.
2. Shards. Stretches are spread by their key, so equal strings meet. For each shard the suffixes that begin
   with a whole string are sorted by Larsson-Sadakane refinement, up to the length of a string; those that
   are still equal then begin with equal strings. More stretches than one shard may hold are split into
   several, and the strings of later shards are looked up in the earlier ones by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.arrays import Texts, mix, owners, range_hashes, slices
from keelson.llm.passage_dedup import identified, sliding_min
from keelson.llm.sketch import CELL_BITS, count_keys, maybe_repeated

LENGTH = 100
RUN = 20
FLUSH_BYTES = 24 << 20
SHARD_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20
FREQUENT_STRINGS = 1 << 23
SAMPLED_STRINGS = 1 << 13
FREQUENT_BITS = 22
BYTES_PER_CELL = 12
MOST_CELL_BITS = 29


def string_groups(texts: Texts, length: int, run: int) -> tuple[np.ndarray, ...]:
    """Groups of neighbouring strings: first start, number of strings, place and hash of their smallest run, and core.

    The core is the hash of that run with bytes before or after it that all strings of the group hold.
    A run of a third of the string or more is a core by itself. Equal strings have equal runs and cores.
    """
    bytes_, side = texts.byte_values(), max(0, min((length - run) // 2, length - 3 * run))
    owner = owners(texts.bounds)
    starts = np.arange(max(0, len(bytes_) - length + 1))
    starts = starts[owner[starts] == owner[starts + length - 1]]
    if not len(starts):
        return starts, starts, starts, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    inner = np.arange(len(bytes_) - run + 1)
    hashes, low = range_hashes(bytes_, inner, inner + run), np.uint64((1 << 32) - 1)
    # Of equal runs the first one counts, so that the choice depends on the string alone.
    place = (sliding_min(hashes & ~low | inner.astype(np.uint64), length - run + 1)[starts] & low).astype(np.int64)
    before = starts + side <= place
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (place[1:] != place[:-1]) | (before[1:] != before[:-1])
    first = np.flatnonzero(new)
    place = place[first]
    core = place - side * before[first]
    return starts[first], np.diff(np.append(first, len(starts))), place, hashes[place], range_hashes(bytes_, core, core + run + side)


def _each(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers first[i] .. first[i] + n[i] - 1 of all i."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def suffix_ranks(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the suffixes at ``starts`` by their first ``length`` bytes; equal strings have equal ranks.

    Each round sorts only the groups that are still equal, by the rank of what follows, and up to doubles
    the number of bytes that the ranks stand for. Suffixes whose ranks no string needs any more are left out.
    """
    n, known = len(data), [min(8, length)]
    while known[-1] < length:
        known.append(min(2 * known[-1], length))
    needed = [np.zeros(n, dtype=bool)]
    needed[0][starts] = True
    for less, more in zip(known[-2::-1], known[:0:-1]):
        wider = needed[0].copy()
        wider[more - less:] |= needed[0][:n - more + less]
        needed.insert(0, wider)
    # UTF-8 has no byte 255, so that 0 can mark the end of the text.
    padded = np.concatenate([data + np.uint8(1), np.zeros(8, np.uint8)])
    words = np.zeros(n, dtype=np.uint64)
    for i in range(known[0]):
        words = words << np.uint64(8) | padded[i:i + n]
    order = np.flatnonzero(needed[0])
    keys, rank, place = words[order], np.zeros(n + 1, dtype=np.int64), np.arange(len(order))
    for i, need in enumerate(needed):
        by_key = np.argsort(keys)
        order, keys = order[by_key], keys[by_key]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = keys[1:] != keys[:-1]
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(keys)))
        rank[order] = np.repeat(place[first], sizes) + 1
        if i + 1 < len(needed):
            left = np.repeat(sizes > 1, sizes) & needed[i + 1][order]
            order, place = order[left], place[left]
            keys = rank[order] << 32 | rank[np.minimum(order + known[i + 1] - known[i], n)]
    return rank[starts]


def first_places(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each string start, in ascending order, the smallest start of an equal string in ``data``."""
    ranks = suffix_ranks(data, starts, length)
    first = np.zeros(len(data) + 1, dtype=np.int64)
    first[ranks[::-1]] = starts[::-1]
    return first[ranks]


def repeated_starts(stretches: list[bytes], length: int, shard_bytes: int) -> list[np.ndarray]:
    """For stretches in order of their place in the corpus: which strings in each start earlier too."""
    out, earlier, at = [], [], 0
    while at < len(stretches):
        to, size = at, 0
        while to < len(stretches) and (to == at or size + len(stretches[to]) <= shard_bytes):
            size += len(stretches[to])
            to += 1
        data = np.frombuffer(b"".join(stretches[at:to]), dtype=np.uint8)
        bounds = np.concatenate([[0], np.cumsum([len(s) for s in stretches[at:to]])])
        owner = owners(bounds)
        starts = np.arange(len(data) - length + 1)
        starts = starts[owner[starts] == owner[starts + length - 1]]
        first = first_places(data, starts, length)
        again = first < starts
        if earlier or to < len(stretches):
            # Strings that are new in this shard may stand in an earlier one: search its sorted keys.
            codes = mix(data.astype(np.uint64) + np.uint64(1))
            new = starts[~again]
            keys = range_hashes(codes, new, new + length)
            found = np.zeros(len(data), dtype=bool)
            for old_keys, old_places, old_data in earlier:
                near = np.minimum(np.searchsorted(old_keys, keys), len(old_keys) - 1)
                hit = np.flatnonzero(old_keys[near] == keys)
                view, old_view = (np.lib.stride_tricks.sliding_window_view(x, length) for x in (data, old_data))
                for some in np.array_split(hit, len(hit) // 50_000 + 1):
                    same = (view[new[some]] == old_view[old_places[near[some]]]).all(axis=1)
                    found[new[some[same]]] = True
            again |= found[first]
            order = np.argsort(keys)
            earlier.append((keys[order], new[order], data))
        out += np.split(again, np.searchsorted(starts, bounds[1:-1]))
        at = to
    return out


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First item and length of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges[::2], edges[1::2] - edges[::2]


def frequent_keys(source: DataFrame, length: int, run: int) -> np.ndarray:
    """A sketch of the keys that about ``FREQUENT_STRINGS`` different strings or more have, judged by a sample of the rows."""
    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = Texts(batch.column("text"))
            begin, n, _, keys, _ = string_groups(texts, length, run)
            starts = _each(begin, n)
            sums = range_hashes(texts.byte_values(), starts, starts + length)
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (np.repeat(keys, n), sums)], names=["key", "string"])

    def twice(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield np.repeat(batch.column("key").to_numpy().view(np.uint64), 2)

    share = min(1.0, SAMPLED_STRINGS / FREQUENT_STRINGS)
    strings = source.sample(share, seed=1).mapInArrow(sampled, "key long, string long").distinct()
    frequent = strings.groupBy("key").count().where(F.col("count") >= share * FREQUENT_STRINGS)
    return count_keys(frequent.select("key"), twice, FREQUENT_BITS)


def open_stretches(source: DataFrame, length: int, run: int) -> DataFrame:
    """Stretches (key, id, twin, at, n, stretch, alone) of ``source`` whose ``n`` strings may occur in others with that key.

    Those without a ``stretch`` are known to occur earlier.
    """
    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slices(batches, "text"):
            yield string_groups(Texts(batch.column("text")), length, run)[-1]

    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_CELL_BITS, max(CELL_BITS, (total // BYTES_PER_CELL).bit_length()))
    sketch = source.sparkSession.sparkContext.broadcast(count_keys(source, keys_of, bits))
    frequent = source.sparkSession.sparkContext.broadcast(frequent_keys(source, length, run))

    def settle(parts: list[tuple]) -> pa.RecordBatch:
        keys, ids, at, sums, sizes, alone, twins = (np.concatenate([p[i] for p in parts]) for i in (0, 1, 2, 3, 4, 6, 7))
        content = [s for p in parts for s in p[5]]
        order = np.lexsort((at, twins, ids, sizes, sums))
        keys, ids, at, sums, sizes, alone, twins = (x[order] for x in (keys, ids, at, sums, sizes, alone, twins))
        repeat, copy = np.zeros((2, len(order)), dtype=bool)
        repeat[1:] = (sums[1:] == sums[:-1]) & (sizes[1:] == sizes[:-1])
        same = np.flatnonzero(repeat)
        repeat[same] = [content[a] == content[b] for a, b in zip(order[same].tolist(), order[same - 1].tolist())]
        # A stretch that is there twice at one place comes from a repeated row and repeats nothing.
        copy[1:] = repeat[1:] & (ids[1:] == ids[:-1]) & (twins[1:] == twins[:-1]) & (at[1:] == at[:-1])
        n, known = sizes - length + 1, np.flatnonzero(repeat & ~copy)
        known = known[np.lexsort((at[known], twins[known], ids[known]))]
        # Neighbours that are both repeated are one run.
        new = np.ones(len(known), dtype=bool)
        new[1:] = (ids[known[1:]] != ids[known[:-1]]) | (twins[known[1:]] != twins[known[:-1]]) | (at[known[1:]] != at[known[:-1]] + n[known[:-1]])
        first = np.flatnonzero(new)
        runs = np.add.reduceat(n[known], first) if len(first) else first
        known, left = known[first], np.flatnonzero(~repeat)
        rows = np.concatenate([left, known])
        spread = mix(ids[known].astype(np.uint64) + twins[known].astype(np.uint64) + at[known].astype(np.uint64))
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([keys[left], spread]).view(np.int64)), pa.array(ids[rows]), pa.array(at[rows]),
            pa.array(np.concatenate([n[left], runs])),
            pa.array([content[i] for i in order[left].tolist()] + [None] * len(known), pa.binary()), pa.array(alone[rows]),
            pa.array(twins[rows])], names=["key", "id", "at", "n", "stretch", "alone", "twin"])

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in slices(batches, "text"):
            texts = Texts(batch.column("text"))
            ids, twins = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "twin"))
            begin, n, place, keys, cores = string_groups(texts, length, run)
            alone = maybe_repeated(frequent.value, keys)
            again = maybe_repeated(sketch.value, cores)
            begin, n, place, keys, alone = (x[again] for x in (begin, n, place, keys, alone))
            if not len(begin):
                continue
            # Both groups around one run make one stretch.
            first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            begin, n, keys, alone = begin[first], np.add.reduceat(n, first), keys[first], alone[first]
            parts = np.where(alone, n, 1)
            n, keys, alone, begin = np.repeat(np.where(alone, 1, n), parts), np.repeat(keys, parts), np.repeat(alone, parts), _each(begin, parts)
            end, owner = begin + n + length - 1, np.searchsorted(texts.bounds, begin, side="right") - 1
            raw, sums = texts.data.tobytes(), range_hashes(texts.byte_values(), begin, end)
            waiting.append((np.where(alone, sums, keys), ids[owner], begin - texts.bounds[owner], sums,
                            end - begin, [raw[a:b] for a, b in zip(begin.tolist(), end.tolist())], alone, twins[owner]))
            size += int((end - begin).sum())
            if size >= FLUSH_BYTES:
                yield settle(waiting)
                waiting, size = [], 0
        if waiting:
            yield settle(waiting)

    return source.mapInArrow(cut_out, "key long, id long, at long, n long, stretch binary, alone boolean, twin long")


def repeated_strings(source: DataFrame, length: int, run: int) -> DataFrame:
    """Runs (id, twin, at, n) of string starts in ``source`` (id, twin, text) that occur earlier too."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        ids, twins, at, n = (table.column(c).to_numpy() for c in ("id", "twin", "at", "n"))
        content, alone = table.column("stretch").to_pylist(), table.column("alone").to_pylist()
        order = np.lexsort((at, twins, ids))
        known, distinct, found = {}, [], [(ids[i], twins[i], at[i], n[i]) for i in order.tolist() if content[i] is None]
        for i in order.tolist():
            if content[i] is not None:
                if known.setdefault(content[i], i) == i:
                    if not alone[i]:  # a string cut out alone has no equal within longer stretches
                        distinct.append(i)
                elif any(x[i] != x[known[content[i]]] for x in (ids, twins, at)):
                    found.append((ids[i], twins[i], at[i], n[i]))
        for i, again in zip(distinct, repeated_starts([content[i] for i in distinct], length, SHARD_BYTES)):
            found += [(ids[i], twins[i], at[i] + a, m) for a, m in zip(*_runs(again))]
        columns = np.array(found, dtype=np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "twin", "at", "n"])

    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A number of partitions that grows with the texts keeps each of them small.
    stretches = open_stretches(source, length, run).repartition(-(-total // BUCKET_BYTES) or 1, "key")
    return stretches.mapInArrow(compare, "id long, twin long, at long, n long")


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_bytes``, ``n_removed``, ``n_spans`` of removed bytes and ``kept``, the other bytes.

    Texts count as UTF-8 and null texts as empty; what is kept may cut a character in two. Ids are
    whole numbers; null ids count as the largest, in the order of a hash of their texts. Rows that share any
    other id must share the text.
    """
    source = identified(docs, id_col, text_col)
    runs = repeated_strings(source, length, min(RUN, length)).groupBy("id", "twin").agg(F.collect_list(F.struct("at", "n")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, found in zip(batch.column("text"), batch.column("runs")):
                data, removed, spans = (text.as_py() or "").encode(), 0, 0
                if found.is_valid:
                    at, n = (found.values.field(c).to_numpy() for c in ("at", "n"))
                    change = np.zeros(len(data) + 1, dtype=np.int64)
                    np.add.at(change, np.minimum(at, len(data)), 1)
                    np.subtract.at(change, np.minimum(at + n + length - 1, len(data)), 1)
                    gone = np.cumsum(change[:-1]) > 0
                    removed, spans = int(gone.sum()), len(_runs(gone)[0])
                    left = np.frombuffer(data, np.uint8)[~gone].tobytes()
                else:
                    left = data
                kept.append(left)
                counts.append((len(data), removed, spans))
            columns = np.array(counts, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, columns), pa.array(kept, pa.binary())],
                                             names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = source.join(runs, ["id", "twin"], "left").select(F.when(F.col("twin") == 0, F.col("id")).alias("id"), "text", "runs")
    cleaned = joined.mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cleaned.select(F.col("id").alias(id_col), "n_bytes", "n_removed", "n_spans", "kept")
