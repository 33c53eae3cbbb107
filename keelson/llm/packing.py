"""Packing tokenized documents into fixed-length sequences, with dominance reduction and best fit.

Documents are tokenized once; only those longer than a sequence are cut. What is left to pack are
piece lengths, and pieces of one length are interchangeable, so the packing works on a histogram with
at most ``capacity`` entries. First, item sets that provably dominate every alternative for their
largest item are fixed for good (Martello and Toth): a pair that fills a sequence exactly, the best
partner where no two items fit beside the largest one, or the best pair where no three do. What
remains is packed best-fit, longest first. The result is a list of patterns with repeat counts;
pieces take their places in it by their number within their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.arrays import Texts, range_hashes, slices
from keelson.llm.ranks import number_in_groups
from keelson.session import cut_lineage

Patterns = list[tuple[tuple[int, ...], int]]
CACHE_WORDS = 1 << 20


def _dominant_set(count: list[int], a: int, capacity: int) -> tuple[int, ...] | None:
    """The item set that dominates all others with the item ``a``, if one of up to three items does."""
    gap = capacity - a
    count[a] -= 1
    try:
        fitting = [s for s in range(1, gap + 1) if count[s]]
        if not fitting:
            return (a,)
        b = fitting[-1]
        smallest = [s for s in fitting[:3] for _ in range(min(3, count[s]))][:3]
        if b == gap or len(smallest) < 2 or smallest[0] + smallest[1] > gap:
            return a, b
        if len(smallest) == 3 and sum(smallest) <= gap:
            return None
        count[b] -= 1
        second = next((s for s in range(min(b, gap - b), 0, -1) if count[s]), None)
        count[b] += 1
        if second is None:
            return None
        # Any other pair must not have a smaller item that is larger than ``second``.
        above = [s for s in fitting if s > second for _ in range(min(2, count[s]))][:2]
        return (a, b, second) if len(above) < 2 or sum(above) > gap else None
    finally:
        count[a] += 1


def _reduce(count: list[int], capacity: int) -> Patterns:
    """Fix dominating sets until none is left; takes their items out of ``count``."""
    fixed, changed = [], True
    while changed:
        changed = False
        for a in range(capacity, 0, -1):
            while count[a] and (items := _dominant_set(count, a, capacity)):
                copies = min(count[s] // items.count(s) for s in set(items))
                for s in items:
                    count[s] -= copies
                fixed.append((items, copies))
                changed = True
    return fixed


def _best_fit(count: list[int], capacity: int) -> Patterns:
    """Best-fit decreasing on counts: equal sequences are filled together."""
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {capacity: []}
    for size in range(capacity, 0, -1):
        n = count[size]
        while n:
            left = next((r for r in range(size, capacity) if open_.get(r)), capacity)
            items, bins = open_[left].pop() if open_.get(left) else ((), n)
            each = left // size
            full = min(bins, n // each)
            take, used = (each, full) if full else (n, 1)
            if items and bins > used:
                open_[left].append((items, bins - used))
            open_.setdefault(left - take * size, []).append((items + (size,) * take, used))
            n -= take * used
    return [group for groups in open_.values() for group in groups]


def pack_lengths(lengths: dict[int, int], capacity: int) -> Patterns:
    """Patterns (lengths in a sequence, number of such sequences) that hold all counted lengths."""
    count = [lengths.get(s, 0) for s in range(capacity + 1)]
    return _reduce(count, capacity) + _best_fit(count, capacity)


class CachedEncoder:
    """Token ids of whole texts, from a byte-level BPE file, looking up each repeated word only once.

    A byte-level tokenizer never joins a word with white space after it, so a text can be encoded as
    runs of white space with the word that follows. Known runs are found by a 64-bit hash. Texts that hold
    an added token, such as an end mark, are encoded whole, as the file says.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.whole = Tokenizer.from_file(path)
        self.added = [token.content.encode() for token in self.whole.get_added_tokens_decoder().values()]
        if "ByteLevel" not in repr(self.tokenizer.pre_tokenizer) or self.tokenizer.normalizer is not None:
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        vocab = self.tokenizer.get_vocab(with_added_tokens=False)
        self.n_bytes = np.zeros(max(vocab.values()) + 1, dtype=np.int64)
        for token, i in vocab.items():
            self.n_bytes[i] = len(token)  # one character per byte in this kind of vocabulary
        self._clear()

    def _clear(self) -> None:
        self.keys, self.at, self.size = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        self.pool, self.used = np.zeros(1 << 16, dtype=np.uint32), 0

    def _encode(self, text: bytes) -> np.ndarray:
        # The fast call leaves out the places of tokens in the text.
        return np.array(self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, leading: np.ndarray) -> None:
        """Add runs; those that begin with white space are encoded together, the others alone."""
        order = np.argsort(~leading, kind="stable")
        keys, starts, ends = keys[order], starts[order], ends[order]
        n = int(leading.sum())
        raw = data.tobytes()
        ids = [self._encode(b"".join(raw[s:e] for s, e in zip(starts[:n].tolist(), ends[:n].tolist())))]
        ids += [self._encode(raw[s:e]) for s, e in zip(starts[n:].tolist(), ends[n:].tolist())]
        joined = np.concatenate(ids)
        until = np.searchsorted(np.cumsum(self.n_bytes[joined]), np.cumsum(ends - starts), side="right")
        sizes = np.diff(until, prepend=0)
        if self.used + len(joined) > len(self.pool):
            self.pool = np.concatenate([self.pool[:self.used], np.zeros(self.used + 2 * len(joined), np.uint32)])
        self.pool[self.used:self.used + len(joined)] = joined
        at = self.used + until - sizes
        self.used += len(joined)
        order = np.argsort(keys)
        where = np.searchsorted(self.keys, keys[order])
        self.keys, self.at, self.size = (np.insert(old, where, new[order]) for old, new in (
            (self.keys, keys), (self.at, at), (self.size, sizes)))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice, and the bounds of each text in them."""
        ids, bounds = self._encode_runs(texts)
        raw = texts.data.tobytes()
        if not any(token in raw for token in self.added):
            return ids, bounds
        own = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        for i, (a, b) in enumerate(zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist())):
            if any(raw.find(token, a, b) >= 0 for token in self.added):
                own[i] = np.array(self.whole.encode(raw[a:b].decode(), add_special_tokens=False).ids, dtype=np.uint32)
        return np.concatenate(own), np.cumsum([0, *map(len, own)])

    def _encode_runs(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        data, n = texts.data, len(texts.data)
        odd = self._unicode_spaces(data)
        cut = np.zeros(n + 1, dtype=bool)
        cut[texts.word_ends] = True
        # A Unicode space before an ASCII one belongs to the same white space: don't cut between them.
        cut &= ~odd
        cut[texts.bounds] = True
        starts = np.flatnonzero(cut[:n])
        ends = np.append(starts[1:], n)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        keys = range_hashes(texts.byte_values(), starts, ends)
        distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) + len(distinct) > CACHE_WORDS:
            self._clear()
        new = first[self._missing(distinct)]
        if len(new):
            leading = np.isin(data[starts[new]], np.frombuffer(b" \t\n\v\f\r", np.uint8))
            # After white space at the end of a text another run would change it: encode that alone.
            leading &= ~np.isin(data[ends[new] - 1], np.frombuffer(b" \t\n\v\f\r", np.uint8)) & ~odd[ends[new]]
            self._learn(data, keys[new], starts[new], ends[new], leading)
        found = np.searchsorted(self.keys, distinct)[which]
        sizes = self.size[found]
        until = np.cumsum(sizes)
        ids = self.pool[np.repeat(self.at[found] - until + sizes, sizes) + np.arange(until[-1])]
        return ids, np.concatenate([[0], until])[np.searchsorted(starts, texts.bounds)]

    def _missing(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.ones(len(keys), dtype=bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] != keys

    @staticmethod
    def _unicode_spaces(data: np.ndarray) -> np.ndarray:
        """Flags of the positions right after a white-space character outside ASCII."""
        after = np.zeros(len(data) + 1, dtype=bool)
        if len(data) >= 2:
            after[2:] = (data[:-1] == 0xC2) & np.isin(data[1:], np.array([0x85, 0xA0], np.uint8))
        if len(data) >= 3:
            a, b, c = data[:-2], data[1:-1], data[2:]
            after[3:] |= (a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))
            after[3:] |= ((a == 0xE2) & (b == 0x81) & (c == 0x9F)) | ((a == 0xE3) & (b == 0x80) & (c == 0x80))
            after[3:] |= (a == 0xE1) & (b == 0x9A) & (c == 0x80)
        return after


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Pieces (id, piece, start, length, ids_crc32) of all documents; a longer one has its short piece first."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachedEncoder(tokenizer)
        for batch in slices(batches, "text"):
            ids, bounds = encoder.encode(Texts(batch.column("text")))
            row, piece, start, length, crc = [], [], [], [], []
            for i in range(len(batch)):
                own = np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(end_id)).astype("<u4")
                ends = range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)
                for k, to in enumerate(ends):
                    at = max(0, to - capacity) if k else 0
                    row.append(i), piece.append(k), start.append(at), length.append(to - at)
                    crc.append(zlib.crc32(own[at:to].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())], names=["id", "piece", "start", "length", "ids_crc32"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per piece: id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    Every document ends with ``end_id``; null and empty texts are that one token. Sequences are filled
    from offset 0 without gaps. Repeated rows are packed once each.
    """
    pieces = cut_lineage(cut_pieces(docs, tokenizer, capacity, end_id, id_col, text_col)
                         .withColumn("part", F.spark_partition_id()))
    # At most one row per length, ``capacity`` in all.
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, sequence, taken = [], 0, dict.fromkeys(lengths, 0)
    for items, copies in pack_lengths(lengths, capacity):
        offset = 0
        for size in items:
            places.append((size, taken[size], sequence, offset))
            taken[size] += copies
            offset += size
        sequence += copies
    places.sort()
    size_of, first_rank, first_sequence, offsets = np.array(places or [(0, 0, 0, 0)], dtype=np.int64).T
    begins = {size: int(np.searchsorted(size_of, size)) for size in lengths}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = {size: int(np.searchsorted(size_of, size, side="right")) for size in begins}
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            at = np.zeros(len(batch), dtype=np.int64)
            for size in np.unique(length).tolist():
                own = length == size
                at[own] = begins[size] + np.searchsorted(first_rank[begins[size]:ends[size]], rank[own], side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(first_sequence[at] + rank - first_rank[at]), pa.array(offsets[at])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = number_in_groups(pieces, "length", "part", ["id", "piece", "ids_crc32"], "rank")
    columns = [F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "rank"]
    kind = pieces.schema["id"].dataType.simpleString()
    return ranked.select(*columns).mapInArrow(
        place, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
