"""Removal of passages that repeat an earlier document, with a count-min prefilter.

A window is a run of ``window`` consecutive words of one document. Every word covered by a window that
also stands in a document with a smaller id is removed. Two passes over the texts find these windows:

1. Each task counts its windows in a sketch, and the sketches are merged. To count fewer keys, a
   window is counted under the smallest hash of the half-length runs inside it; equal windows have
   equal keys, so the estimate can only be too high.
2. Windows that the sketch calls repeated are grouped exactly, by 96-bit hashes of their words. A task
   first settles repeats among its own documents and passes on one row per distinct window, so a
   passage that a third of all documents share doesn't pile up anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.arrays import Texts, mix, owners, range_hashes, slices
from keelson.llm.sketch import count_keys, maybe_repeated

WINDOW = 50
FLUSH_WINDOWS = 1 << 21
NO_ID = (1 << 63) - 1


def identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, twin, text) of ``docs``; ``id`` and ``twin`` identify a document and give its place in the order.

    ``twin`` is 0 or, for a null id, a hash of the text: these documents come last, in the order of their hashes.
    """
    own, text = F.col(id_col).cast("long"), F.col(text_col)
    twin = F.when(own.isNull(), F.greatest(F.shiftrightunsigned(F.xxhash64(text), 1), F.lit(1))).otherwise(0)
    return docs.select(F.coalesce(own, F.lit(NO_ID)).alias("id"), twin.cast("long").alias("twin"), text.alias("text"))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def window_starts(texts: Texts, window: int) -> np.ndarray:
    """The words at which a whole window of one document begins."""
    owner = owners(texts.word_bounds)
    starts = np.arange(max(0, len(owner) - window + 1))
    return starts[owner[starts] == owner[starts + window - 1]]


def window_keys(words: np.ndarray, window: int, starts: np.ndarray) -> np.ndarray:
    """The key under which each window is counted."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    part = (window + 1) // 2
    inner = np.arange(len(words) - part + 1)
    return sliding_min(range_hashes(words, inner, inner + part), window - part + 1)[starts]


def _runs(new: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First item and length of each run of consecutive positions; ``new`` flags where runs must end."""
    new = new.copy()
    new[1:] |= at[1:] != at[:-1] + 1
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(at)))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Flags of the rows that differ from the row before in any column; the first row is flagged."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def _settle(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Rows for the exact pass: each distinct window where the smallest id has it, with key and check,
    and the runs of windows that these already show to be repeated, without a check."""
    key, check, ids, twins, at = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((at, twins, ids, check, key))
    key, check, ids, twins, at = key[order], check[order], ids[order], twins[order], at[order]
    distinct = _changes(key, check)
    smallest = np.flatnonzero(distinct)[np.cumsum(distinct) - 1]
    own = (ids == ids[smallest]) & (twins == twins[smallest])
    first, n = _runs(distinct[own], at[own])
    open_ = key[own][first], check[own][first], ids[own][first], at[own][first], n, twins[own][first]

    ids, twins, at = ids[~own], twins[~own], at[~own]
    order = np.lexsort((at, twins, ids))
    ids, twins, at = ids[order], twins[order], at[order]
    first, m = _runs(_changes(ids, twins), at) if len(ids) else (np.zeros(0, np.int64),) * 2
    ids, twins, at = ids[first], twins[first], at[first]
    spread = mix(ids.astype(np.uint64) + twins.astype(np.uint64) + at.astype(np.uint64))
    unchecked = np.repeat([False, True], [len(n), len(m)])
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([open_[0], spread]).view(np.int64)),
        pa.array(np.concatenate([open_[1], np.zeros(len(m), np.int32)]), mask=unchecked),
        pa.array(np.concatenate([open_[2], ids])), pa.array(np.concatenate([open_[5], twins])), pa.array(np.concatenate([open_[3], at]).astype(np.int32)),
        pa.array(np.concatenate([open_[4], m]).astype(np.int32))], names=["key", "check", "id", "twin", "at", "n"])


def repeated_windows(source: DataFrame, window: int) -> DataFrame:
    """Runs of windows (id, twin, at, n) of ``source`` (id, twin, text) that an earlier document has too."""
    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slices(batches, "text"):
            texts = Texts(batch.column("text"))
            starts = window_starts(texts, window)
            keys = window_keys(texts.word_hashes(), window, starts)
            # Once per document: within one, only a key's first window counts.
            owner = owners(texts.word_bounds)[starts]
            new = np.ones(len(keys), dtype=bool)
            new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
            yield keys[new]

    sketch = source.sparkSession.sparkContext.broadcast(count_keys(source, keys_of))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in slices(batches, "text"):
            texts = Texts(batch.column("text"))
            ids, twins = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "twin"))
            words, starts = texts.word_hashes(), window_starts(texts, window)
            starts = starts[maybe_repeated(sketch.value, window_keys(words, window, starts))]
            if len(starts):
                owner = owners(texts.word_bounds)[starts]
                check = range_hashes(mix(words), starts, starts + window).astype(np.uint32).view(np.int32)
                waiting.append((range_hashes(words, starts, starts + window), check, ids[owner], twins[owner],
                                starts - texts.word_bounds[owner]))
                n += len(starts)
            if n >= FLUSH_WINDOWS:
                yield _settle(waiting)
                waiting, n = [], 0
        if waiting:
            yield _settle(waiting)

    rows = source.mapInArrow(candidates, "key long, check int, id long, twin long, at int, n int")
    smallest = F.min(F.struct("id", "twin")).over(Window.partitionBy("key", "check"))
    return rows.withColumn("smallest", smallest).where("check is null or struct(id, twin) > smallest").select("id", "twin", "at", "n")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by one space.

    Ids are whole numbers; null ids count as the largest, in the order of a hash of their texts. Repeated rows, which share id and text, are
    one document: neither removes words of the other. Null texts have no words.
    """
    source = identified(docs, id_col, text_col)
    runs = repeated_windows(source, window).groupBy("id", "twin").agg(F.collect_list(F.struct("at", "n")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, found in zip(batch.column("text"), batch.column("runs")):
                words = (text.as_py() or "").encode().split()
                if found.is_valid and len(found.values):
                    at = found.values.field("at").to_numpy().astype(np.int64)
                    n = found.values.field("n").to_numpy().astype(np.int64)
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(change, np.minimum(at, len(words)), 1)
                    np.subtract.at(change, np.minimum(at + n + window - 1, len(words)), 1)
                    keep = np.cumsum(change[:-1]) == 0
                    n_removed.append(len(words) - int(keep.sum()))
                    n_words.append(len(words))
                    words = compress(words, keep.tolist())
                else:
                    n_removed.append(0)
                    n_words.append(len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(kept, pa.string())], names=["id", "n_words", "n_removed", "kept"])

    joined = source.join(runs, ["id", "twin"], "left").select(F.when(F.col("twin") == 0, F.col("id")).alias("id"), "text", "runs")
    cleaned = joined.mapInArrow(cut, "id long, n_words long, n_removed long, kept string")
    return cleaned.select(F.col("id").alias(id_col), "n_words", "n_removed", "kept")
