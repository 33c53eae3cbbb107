"""Distributed count-min sketches that tell keys seen once from keys seen again.

Every task counts its keys in cells addressed by two hashes, and the cells of all tasks are added up.
Counts stop at two, since only "once" and "again" matter, so a cell takes two bits. A key can share
cells with others, which makes its estimate too high but never too low. The merged sketch has a fixed
size and can be sent to every task; with more keys than cells it lets more of them through, and loses
none.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelson.llm.arrays import mix

CELL_BITS = 27
SEGMENT_BITS = 20
ROWS = 2


def cells(keys: np.ndarray, row: int, cell_bits: int) -> np.ndarray:
    return (mix(keys + np.uint64(row + 1)) >> np.uint64(64 - cell_bits)).astype(np.int64)


def _pack(offsets: np.ndarray) -> bytes:
    flags = np.zeros(1 << SEGMENT_BITS, dtype=bool)
    flags[offsets] = True
    return zlib.compress(np.packbits(flags).tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), dtype=np.uint8)


def maybe_repeated(again: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Flags of the keys that the merged sketch may have seen more than once."""
    out = np.ones(len(keys), dtype=bool)
    cell_bits = (8 * again.shape[1]).bit_length() - 1
    for row in range(ROWS):
        at = cells(keys, row, cell_bits)
        out &= (again[row][at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
    return out


def count_keys(source: DataFrame, keys_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
               cell_bits: int = CELL_BITS) -> np.ndarray:
    """The merged sketch, as flags of its cells, of the 64-bit keys that ``keys_of`` finds in the batches of each task.

    A key that counts twice, such as one found in two documents, has to be given twice. Each row of the
    sketch has 2 ** ``cell_bits`` cells.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(keys_of(batches))
        keys = np.concatenate(found) if found else np.zeros(0, np.uint64)
        for row in range(ROWS if len(keys) else 0):
            at, n = np.unique(cells(keys, row, cell_bits), return_counts=True)
            bounds = np.searchsorted(at, np.arange((1 << cell_bits - SEGMENT_BITS) + 1) << SEGMENT_BITS)
            for segment in np.flatnonzero(np.diff(bounds)).tolist():
                own = slice(bounds[segment], bounds[segment + 1])
                offsets = at[own] & ((1 << SEGMENT_BITS) - 1)
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array([row], pa.int32()), "segment": pa.array([segment], pa.int32()),
                    "once": pa.array([_pack(offsets)], pa.binary()),
                    "again": pa.array([_pack(offsets[n[own] > 1])], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[tuple[int, int], list[np.ndarray]] = {}
        for batch in batches:
            for row, segment, once, again in zip(*(c.to_pylist() for c in batch.columns)):
                have = merged.setdefault((row, segment), [np.zeros(1 << SEGMENT_BITS - 3, np.uint8) for _ in range(2)])
                once = _unpack(once)
                have[1] |= _unpack(again) | (have[0] & once)
                have[0] |= once
        for (row, segment), (_, again) in merged.items():
            yield pa.RecordBatch.from_pydict({"row": pa.array([row], pa.int32()), "segment": pa.array([segment], pa.int32()),
                                              "again": pa.array([zlib.compress(again.tobytes(), 1)], pa.binary())})

    # Partial sketches are added up as they arrive, so their number doesn't matter.
    partials = source.mapInArrow(partial, "row int, segment int, once binary, again binary")
    merged = partials.repartition("row", "segment").mapInArrow(merge, "row int, segment int, again binary")
    flags = np.zeros((ROWS, 1 << cell_bits - 3), dtype=np.uint8)
    width = 1 << SEGMENT_BITS - 3
    for r in merged.collect():  # a fixed number of rows, whatever the input
        flags[r["row"], r["segment"] * width:(r["segment"] + 1) * width] = _unpack(r["again"])
    return flags
