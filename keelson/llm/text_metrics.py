"""Structure counts of whole texts: words, symbols, repeated lines and repeated three-word windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.arrays import Texts, covered, mix, owners, range_hashes, slices, sums_between

METRICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the items that equal an earlier one, and of those that equal any other one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return later, any_


def structure(texts: Texts) -> dict[str, np.ndarray]:
    """METRICS of each text of a slice."""
    starts, bounds = texts.word_starts, texts.word_bounds
    per_word = sums_between((texts.data & 0xC0) != 0x80, np.stack([starts, texts.word_ends], 1).ravel())[::2]
    out = {"n_words": texts.n_words(), "word_chars": sums_between(per_word, bounds),
           "n_symbols": texts.count(SYMBOLS[texts.data])}

    # Lines end at a line feed or at the end of their text; those without a word don't count.
    n = len(texts.data)
    inner = np.flatnonzero(texts.data == 10)
    line_starts = np.unique(np.concatenate([texts.bounds, inner + 1]))
    line_ends = np.append(line_starts[1:], n)
    line_ends = line_ends - ((line_ends > line_starts) & (np.append(texts.data, 0)[line_ends - 1] == 10))
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_bounds = np.searchsorted(line_starts, texts.bounds)
    lines = range_hashes(texts.byte_values(), line_starts, line_ends)
    later, _ = repeated(mix(lines + owners(line_bounds).astype(np.uint64)))
    out |= {"n_lines": np.diff(line_bounds), "n_dup_lines": sums_between(later, line_bounds)}

    n_words, owner = len(starts), owners(bounds)
    first = np.arange(max(0, n_words - 2))
    first = first[owner[first] == owner[first + 2]]
    windows = range_hashes(texts.word_hashes(), first, first + 3)
    _, again = repeated(mix(windows + owner[first].astype(np.uint64)))
    out["n_repeat_words"] = sums_between(covered(first[again], 3, n_words), bounds)
    return out


def text_metrics(docs: DataFrame, id_col: str, text_col: str, extra: dict[str, str] | None = None) -> DataFrame:
    """Per row: ``id``, the columns of ``extra`` (new name: column, as text) and METRICS; null texts count 0."""
    extra = extra or {}
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         *(F.col(c).cast("string").alias(name) for name, c in extra.items()))
    kept = ["id", *extra]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts = structure(Texts(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(counts[m], pa.int64()) for m in METRICS)],
                                             names=[*kept, *METRICS])

    schema = ", ".join([f"id {source.schema['id'].dataType.simpleString()}", *(f"{c} string" for c in extra),
                        *(f"{m} long" for m in METRICS)])
    return source.mapInArrow(measure, schema)
