"""Ranked lexical search: the documents that fit each item best, scoring equal bags of words only once.

Only an item's own terms matter to its scores. So a document is reduced to its bag: how often it holds each
term of the items, and ``m``, a measure of its length. Documents with equal bags get equal scores for every
item. They form a class, which is scored once and then stands for its members in order of their ids.

Items are taken in blocks with a bounded number of terms, and each block is held against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.arrays import Texts, owners, slices
from keelson.session import new_run_folder

TOP = 10
LENGTH_PERCENT = 90
BLOCK_TERMS = 1 << 15
SCORED_CELLS = 1 << 22

_SEPARATES = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the terms of all texts, in order, and the bounds of each text."""
    texts = Texts(column, _SEPARATES)
    return texts.word_hashes(lower_ascii=True), texts.word_bounds


def _item_blocks(items: DataFrame, block_terms: int) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """Items (id, distinct terms), in blocks of ``block_terms`` terms or of a single longer item."""
    block, size = [], 0
    for row in items.groupBy("id").agg(F.array_join(F.collect_list("text"), " ").alias("text")).toLocalIterator():
        terms = np.unique(_terms(pa.array([row["text"]], pa.string()))[0])
        if block and size + len(terms) > block_terms:
            yield block
            block, size = [], 0
        block.append((row["id"], terms))
        size += len(terms)
    if block:
        yield block


def _bags(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(id, n, terms, times): the number of terms, and how often those of ``vocabulary`` occur, by their place in it."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, bounds = _terms(batch.column("text"))
            at = np.minimum(np.searchsorted(shared.value, keys), len(shared.value) - 1)
            known = shared.value[at] == keys
            found, times = np.unique(owners(bounds)[known] * len(shared.value) + at[known], return_counts=True)
            doc, term = np.divmod(found, len(shared.value))
            ends = pa.array(np.searchsorted(doc, np.arange(len(batch) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(bounds), pa.int64()), pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))], names=["id", "n", "terms", "times"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, times array<int>")


def _classes(bags: DataFrame, m: Column, top: int) -> DataFrame:
    """(m, terms, times, ids): each distinct bag, with the ``top`` smallest ids that have it.

    Bags are brought together by their hash and told apart by their contents. No more than ``top`` rows of a class
    leave a task, however many documents share it.
    """
    bag = ["hash", "m", "terms", "times"]
    members = bags.where("id is not null and size(terms) > 0").withColumn("m", m).withColumn("hash", F.xxhash64("m", "terms", "times"))
    first = F.row_number().over(Window.partitionBy(*bag).orderBy("id"))
    return members.withColumn("place", first).where(F.col("place") <= top).groupBy(*bag).agg(
        F.sort_array(F.collect_list("id")).alias("ids")).drop("hash")


def _best(classes: DataFrame, items: list[np.ndarray], weights: np.ndarray, top: int) -> DataFrame:
    """(item, score, ids) of the ``top`` best classes per item and task, by score, then smallest id."""
    shared = classes.sparkSession.sparkContext.broadcast((items, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        best: list[list[tuple[int, list[int]]]] = [[] for _ in items]
        step = max(SCORED_CELLS // len(weights), 1)
        for batch in (b.slice(i, step) for b in batches for i in range(0, len(b), step)):
            m, terms, times, ids = batch.columns
            doc = np.repeat(np.arange(len(batch)), terms.value_lengths().to_numpy())
            term, tf = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
            parts = np.zeros((len(weights), len(batch)), dtype=np.int64)
            parts[term, doc] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m.to_numpy()[doc]))
            for i, own in enumerate(items):
                scores = parts[own].sum(axis=0)
                least = max(best[i][-1][0] if len(best[i]) == top else 1, 1)
                if len(scores) > top:
                    least = max(least, int(np.partition(scores, -top)[-top]))
                at = np.flatnonzero(scores >= least)
                if len(at):
                    new = list(zip(scores[at].tolist(), ids.take(pa.array(at)).to_pylist()))
                    best[i] = sorted(best[i] + new, key=lambda c: (-c[0], c[1]))[:top]
        rows = [(i, *found) for i, own in enumerate(best) for found in own]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), [pa.int32(), pa.int64(), pa.list_(pa.int64())])], names=["item", "score", "ids"])

    return classes.mapInArrow(score, "item int, score long, ids array<long>")


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS, id_col: str = "doc_id",
                     text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per item the ``top`` documents with the highest scores above 0: (item_id, rank, doc_id, score).

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z. Rare terms
    weigh more, repeats count ever less, and long documents need more of them. Equal scores rank by ascending id.
    Rows with the same item id are one item with the terms of all. Items without terms have no rows. Documents
    without an id count in the statistics but aren't returned; repeated documents are returned as often as they
    stand there. Terms are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    folder = new_run_folder(spark, "ranked-search")
    out = spark.createDataFrame([], f"{item_col} {items.schema[item_col].dataType.simpleString()}, rank int, {id_col} long, score long")
    wanted = items.select(F.col(item_col).alias("id"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    for number, block in enumerate(_item_blocks(wanted, block_terms)):
        vocabulary = np.unique(np.concatenate([terms for _, terms in block]))
        if not len(vocabulary):
            continue
        _bags(source, vocabulary).write.parquet(f"{folder}/bags-{number}")
        bags = spark.read.parquet(f"{folder}/bags-{number}")
        n_docs, n_terms = bags.agg(F.count(F.when(F.col("n") > 0, 1)), F.sum("n")).first()
        if not n_terms:
            return out
        df = np.zeros(len(vocabulary), dtype=np.int64)
        for term, n in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term of the block
            df[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], dtype=np.int64)
        m = F.expr(f"{100 - LENGTH_PERCENT} + (cast({LENGTH_PERCENT} as decimal(38,0)) * n * {n_docs}L) div {n_terms}L")
        places = [np.searchsorted(vocabulary, terms) for _, terms in block]
        best = _best(_classes(bags, m, top), places, weights, top).withColumn("id", F.explode("ids"))
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
        ids = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)],
                                    f"item int, {item_col} {out.schema[item_col].dataType.simpleString()}")
        ranked = best.withColumn("rank", rank).where(F.col("rank") <= top).join(F.broadcast(ids), "item")
        ranked.select(item_col, "rank", F.col("id").alias(id_col), "score").write.parquet(f"{folder}/found/block={number}")
        out = spark.read.schema(out.schema).parquet(f"{folder}/found/*")
    return out
