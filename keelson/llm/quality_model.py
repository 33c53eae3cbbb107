"""Text quality from a factorisation machine.

A text is described by its hashed words, weighted by how often they occur, and by structure statistics
and numeric metadata in coarse steps. The machine adds a weight for every feature and a weight for
every pair of features, where a pair's weight is the product of two short vectors. With the
sum-of-squares identity all pairs cost no more than one pass over the features. Training uses a bounded
sample of labelled texts; scoring runs over all texts in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.arrays import Texts, mix, owners, slices
from keelson.llm.text_metrics import structure

FEATURE_BITS = 16
FACTORS = 8
MAX_TRAINING_ROWS = 12_000
EPOCHS, BATCH, RATE, DECAY = 8, 128, 0.05, 1e-5
_UPPER, _DIGIT, _MARK = (np.isin(np.arange(256), list(chars)) for chars in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?.,;:"))

Weights = tuple[float, np.ndarray, np.ndarray]


def statistics(texts: Texts, metadata: list[np.ndarray]) -> np.ndarray:
    """Structure and metadata of each text, one column each, in whole steps."""
    s = structure(texts)
    words, lines, size = np.maximum(s["n_words"], 1), np.maximum(s["n_lines"], 1), np.maximum(np.diff(texts.bounds), 1)
    columns = [2 * np.log2(s["n_words"] + 1), 2 * s["word_chars"] / words, 10 * np.minimum(s["n_symbols"] / words, 3),
               10 * s["n_repeat_words"] / words, 10 * s["n_dup_lines"] / lines, np.log2(words / lines + 1),
               10 * texts.count(_UPPER[texts.data]) / size, 20 * texts.count(_DIGIT[texts.data]) / size,
               20 * np.minimum(texts.count(_MARK[texts.data]) / words, 3), 10 * texts.count(texts.data > 127) / size]
    return np.stack(columns + [np.where(np.isnan(m), -1, np.log2(np.abs(np.nan_to_num(m)) + 1)) for m in metadata], 1).astype(np.int64)


def features(texts: Texts, metadata: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts, and the bounds of each text in them."""
    owner = owners(texts.word_bounds)
    bucket = (texts.word_hashes() >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    word, n = np.unique(owner << FEATURE_BITS | bucket, return_counts=True)
    value = np.log1p(n)
    norm = np.sqrt(np.bincount(word >> FEATURE_BITS, value ** 2, len(texts)))
    value /= norm[word >> FEATURE_BITS]
    steps = statistics(texts, metadata)
    number = mix((np.arange(steps.shape[1]) << 32 | steps & 0xFFFFFFFF).astype(np.uint64)) >> np.uint64(64 - FEATURE_BITS)
    all_owner = np.concatenate([word >> FEATURE_BITS, np.repeat(np.arange(len(texts)), steps.shape[1])])
    order = np.argsort(all_owner, kind="stable")
    index = np.concatenate([word & (1 << FEATURE_BITS) - 1, number.astype(np.int64).ravel()])[order]
    values = np.concatenate([value, np.ones(steps.size)])[order]
    return index, values, np.searchsorted(all_owner[order], np.arange(len(texts) + 1))


def margins(weights: Weights, index: np.ndarray, values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each text, and the summed vectors of its features. Every text has features."""
    bias, linear, factors = weights
    scaled = factors[index] * values[:, None]
    total = np.add.reduceat(scaled, bounds[:-1])
    pairs = (total ** 2 - np.add.reduceat(scaled ** 2, bounds[:-1])).sum(axis=1) / 2
    return bias + np.add.reduceat(linear[index] * values, bounds[:-1]) + pairs, total


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7) -> Weights:
    """Fit by AdaGrad on the log loss. Without both labels the score is the same for every text."""
    rng = np.random.default_rng(seed)
    linear, factors = np.zeros(1 << FEATURE_BITS), rng.normal(0, 0.01, (1 << FEATURE_BITS, FACTORS))
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return bias, linear, np.zeros_like(factors)
    seen_linear, seen_factors = np.full_like(linear, 1e-6), np.full_like(factors, 1e-6)
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), BATCH):
            own = order[at:at + BATCH]
            index, values = (np.concatenate(x) for x in zip(*(rows[i] for i in own)))
            bounds = np.concatenate([[0], np.cumsum([len(rows[i][0]) for i in own])])
            margin, total = margins((bias, linear, factors), index, values, bounds)
            error = (1 / (1 + np.exp(-margin)) - labels[own]) / len(own)
            by_feature = np.repeat(error, np.diff(bounds)) * values
            used, place = np.unique(index, return_inverse=True)
            step = np.bincount(place, by_feature) + DECAY * linear[used]
            seen_linear[used] += step ** 2
            linear[used] -= RATE * step / np.sqrt(seen_linear[used])
            slopes = by_feature[:, None] * (np.repeat(total, np.diff(bounds), axis=0) - factors[index] * values[:, None])
            step = np.stack([np.bincount(place, slopes[:, f]) for f in range(FACTORS)], 1) + DECAY * factors[used]
            seen_factors[used] += step ** 2
            factors[used] -= RATE * step / np.sqrt(seen_factors[used])
            bias -= RATE * float(error.sum())
    return bias, linear, factors


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", metadata_cols: tuple[str, ...] = (),
                  max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Per row: id and ``score``, the probability that the text's label is 1.

    ``labels`` (id, label_col) holds the rows to learn from; null labels are skipped, and beyond
    ``max_training_rows`` a fixed choice by hashed id is used. Null and empty texts are scored by their
    statistics. Metadata columns must be numeric; nulls are a value of their own.
    """
    meta = [f"meta{i}" for i in range(len(metadata_cols))]
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         *(F.col(c).cast("double").alias(m) for c, m in zip(metadata_cols, meta)))
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        "label in (0, 1) and id is not null").orderBy(F.xxhash64("id"), "id").limit(max_training_rows)

    def described(batch: pa.RecordBatch):
        return features(Texts(batch.column("text")), [batch.column(m).to_numpy(zero_copy_only=False).astype(float) for m in meta])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            index, values, bounds = described(batch)
            cut = list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
            yield pa.RecordBatch.from_arrays([
                batch.column("label"), pa.array([index[a:b].astype(np.uint16).tobytes() for a, b in cut], pa.binary()),
                pa.array([values[a:b].astype(np.float32).tobytes() for a, b in cut], pa.binary())], names=["label", "index", "value"])

    # At most ``max_training_rows`` rows: small enough to broadcast and to fit on the driver.
    sample = source.join(F.broadcast(chosen), "id").select("label", "text", *meta)
    rows = sample.mapInArrow(extract, "label int, index binary, value binary").toArrow().to_pydict()
    weights = train([(np.frombuffer(i, np.uint16).astype(np.int64), np.frombuffer(v, np.float32).astype(float))
                     for i, v in zip(rows["index"], rows["value"])], np.array(rows["label"], dtype=float))
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            margin, _ = margins(shared.value, *described(batch))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))],
                                             names=["id", "score"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)
