"""Approximate nearest neighbours with a tree of k-means clusters, searched best bin first.

1. A tree is fitted to a bounded sample: k-means splits the vectors of a node among its children until few are left.
2. Every vector goes down the tree to a leaf.
3. A query keeps the nodes it has seen in a priority queue and always opens the one whose centre is closest, so
   it visits leaves in the order of their promise. How many it visits is calibrated: for some queries the true
   neighbours are found among all vectors, and visits are widened until enough of these lie in a visited leaf.
4. Leaves that follow each other in the tree are stored together in groups of bounded size. A query is sent once to
   each group that holds leaves it visits, is compared with these leaves only, and returns with the best of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import new_run_folder

NEIGHBOURS = 5
RECALL = 0.95
SAMPLE_VECTORS = 1 << 16
CALIBRATION_QUERIES = 256
BRANCHES = 8
LEAF_VECTORS = 256
LEAF_SAMPLE = 16
GROUP_VECTORS = 1 << 16
GROUP_QUERIES = 1 << 12
SLACK = 1e-9

NO_MATCHES = pa.RecordBatch.from_pydict({"query": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})


def directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``; equal rows give equal results wherever they stand."""
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


class ClusterTree:
    """Nodes with a centre each; the children of a node are numbered one after another, and leaves have none."""

    def __init__(self, sample: np.ndarray, leaf_size: float):
        self.centres, self.first, self.last = [np.zeros(sample.shape[1])], [0], [0]
        random, waiting = np.random.default_rng(7), [(0, directions(sample))]
        while waiting:
            node, points = waiting.pop()
            if len(points) <= leaf_size:
                continue
            centres = points[np.sort(random.choice(len(points), min(BRANCHES, len(points)), replace=False))]
            for _ in range(10):
                nearest = (points @ centres.T).argmax(axis=1)
                sums = np.stack([points[nearest == i].sum(axis=0) for i in range(len(centres))])
                sums = sums[np.abs(sums).max(axis=1) > 0]
                centres = directions(sums)
            nearest = (points @ centres.T).argmax(axis=1)
            used = np.unique(nearest)
            if len(used) > 1:
                self.first[node], self.last[node] = len(self.first), len(self.first) + len(used)
                for i in used.tolist():
                    waiting.append((len(self.first), points[nearest == i]))
                    self.centres.append(centres[i])
                    self.first.append(0)
                    self.last.append(0)
        self.centres = np.array(self.centres)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        out, waiting = np.zeros(len(points), dtype=np.int32), [(0, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            first, last = self.first[node], self.last[node]
            if first == last:
                out[rows] = node
                continue
            nearest = (points[rows] @ self.centres[first:last].T).argmax(axis=1)
            waiting += [(first + i, rows[nearest == i]) for i in np.unique(nearest).tolist()]
        return out

    def visit(self, point: np.ndarray, visits: int | None = None) -> list[int]:
        """The first ``visits`` leaves for a query, best bin first."""
        queue, leaves = [(0.0, 0)], []
        while queue and (visits is None or len(leaves) < visits):
            _, node = heappop(queue)
            first, last = self.first[node], self.last[node]
            if first == last:
                leaves.append(node)
            else:
                for i, near in enumerate((self.centres[first:last] @ point).tolist()):
                    heappush(queue, (-near, first + i))
        return leaves


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.RecordBatch:
    """(query, id, score) of the ``k`` vectors with the largest cosine per query; ties go to smaller ids.

    Of many equal vectors only the first ones can be among the best, so the others are left out beforehand.
    """
    equal = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
    order = np.lexsort((ids, equal))
    equal = equal[order]
    order = order[np.arange(len(ids)) - np.searchsorted(equal, equal) <= k]
    ids, vectors = ids[order], vectors[order]
    found = []
    points, step = directions(vectors), max((1 << 22) // len(ids), 1)
    for at in range(0, len(queries), step):
        near = directions(queries[at:at + step]) @ points.T
        near[query_ids[at:at + step, None] == ids] = -2
        least = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(near), -1.5)
        query, other = np.nonzero(near >= np.maximum(least - SLACK, -1.5)[:, None])
        score = cosines(queries[at + query], vectors[other])
        ranked = np.lexsort((ids[other], -score, query))
        query, other, score = query[ranked], other[ranked], score[ranked]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append((query_ids[at + query[kept]], ids[other[kept]], score[kept]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query", "id", "score"])


def group_leaves(sizes: dict[int, int]) -> dict[int, tuple[int, int]]:
    """Per leaf its first group and the number of groups it fills, given how many vectors each leaf has."""
    out, group, filled = {}, -1, GROUP_VECTORS
    for leaf, n in sorted(sizes.items()):
        parts = -(-n // GROUP_VECTORS)
        if filled + n > GROUP_VECTORS:
            group, filled = group + 1, 0
        out[leaf] = group, parts
        group, filled = group + parts - 1, filled + n if parts == 1 else GROUP_VECTORS
    return out


def _ranked(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= k)


def _calibrated_visits(index: DataFrame, queries: DataFrame, tree: ClusterTree, k: int, recall: float) -> int:
    """How many leaves to visit so that ``recall`` of some queries' true neighbours, found among all vectors, are met."""
    rows = queries.orderBy(F.xxhash64("id")).limit(CALIBRATION_QUERIES).toArrow()
    own, points = rows.column("id").to_numpy(), _matrix(rows.column("vector"))
    if not len(own):
        return 1

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield best_matches(own, points, batch.column("id").to_numpy(), _matrix(batch.column("vector")), k)

    true = _ranked(index.select("id", "vector").mapInArrow(match, "query long, id long, score double"), k)
    places = {i: {leaf: n for n, leaf in enumerate(tree.visit(p))} for i, p in zip(own.tolist(), directions(points))}
    homes = true.join(index.select("id", "leaf"), "id").select("query", "leaf").collect()  # k rows for each of these queries
    needed = np.sort([places[r["query"]][r["leaf"]] + 1 for r in homes])
    return int(needed[max(int(np.ceil(recall * len(needed))) - 1, 0)]) if len(needed) else 1


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = NEIGHBOURS, recall: float = RECALL, sample: int = SAMPLE_VECTORS,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per row where the SQL condition ``is_query`` holds, its ``k`` nearest other rows: (query_id, rank, vec_id, score).

    The score is the cosine in double precision; ties go to the smaller id. The tree is fitted to ``sample`` vectors,
    chosen by a hash of their ids, and every vector is indexed. The share of true neighbours found is about ``recall``.
    Vectors that are null, zero or hold a null or a number that isn't finite take no part, nor do rows
    without an id or with another length than most. Repeated rows are found as often as they stand there.
    """
    spark = vectors.sparkSession
    folder = new_run_folder(spark, "neighbours")
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(F.col(id_col).isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double").withColumnRenamed("vec_id", id_col)
    rows, n = rows.where(F.size("vector") == lengths["length"]), lengths["count"]
    chosen = rows.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30)) < int((1 << 30) * min(sample / n, 1))).limit(2 * sample)
    chosen = _matrix(chosen.select("vector").toArrow().column("vector"))
    tree = ClusterTree(chosen, max(LEAF_VECTORS * len(chosen) / n, LEAF_SAMPLE)) if len(chosen) else ClusterTree(np.ones((1, lengths["length"])), 1)
    shared = spark.sparkContext.broadcast(tree)

    def index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaves = shared.value.leaves_of(directions(_matrix(batch.column("vector"))))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], names=["id", "vector", "asks", "leaf"])

    rows.mapInArrow(index_rows, "id long, vector array<double>, asks boolean, leaf int").write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    queries = index.where("asks").dropDuplicates(["id"]).select("id", "vector")
    visits = _calibrated_visits(index, queries, tree, k, recall)

    sizes = dict(tuple(r) for r in index.groupBy("leaf").count().collect())  # no more leaves than the sample allows
    groups = group_leaves(sizes)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [shared.value.visit(p, visits) for p in directions(_matrix(batch.column("vector")))] if len(batch) else []
            to = [sorted({g for leaf in own if leaf in groups for g in range(groups[leaf][0], sum(groups[leaf]))}) for own in leaves]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int32())), pa.array(to, pa.list_(pa.int64()))],
                                             names=["id", "vector", "leaves", "groups"])

    queries.mapInArrow(plan, "id long, vector array<double>, leaves array<int>, groups array<long>").write.parquet(f"{folder}/queries")
    asking = spark.read.parquet(f"{folder}/queries").withColumn("group", F.explode("groups")).drop("groups")
    places = spark.createDataFrame([(leaf, *place) for leaf, place in groups.items()], "leaf int, first long, parts long")
    stored = index.join(F.broadcast(places), "leaf").withColumn("group", F.col("first") + F.pmod(F.xxhash64("id"), "parts"))

    # Many queries of one group are cut into parts, each of which meets all vectors of the group.
    parts = asking.groupBy("group").agg(F.ceil(F.count("*") / GROUP_QUERIES).alias("parts"))
    asking = asking.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    stored = stored.drop("parts").join(parts, "group").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))

    def search(asking: pa.Table, stored: pa.Table) -> pa.Table:
        own, points, leaves = asking.column("id").to_numpy(), _matrix(asking.column("vector")), asking.column("leaves").combine_chunks()
        query, visited = np.repeat(np.arange(len(own)), leaves.value_lengths().to_numpy()), leaves.flatten().to_numpy()
        ids, vectors, leaf = stored.column("id").to_numpy(), _matrix(stored.column("vector")), stored.column("leaf").to_numpy()
        found = [NO_MATCHES]
        for each in np.unique(leaf).tolist():
            visitors, here = query[visited == each], leaf == each
            if len(visitors):
                found.append(best_matches(own[visitors], points[visitors], ids[here], vectors[here], k))
        matches = pa.Table.from_batches(found).sort_by([("query", "ascending"), ("score", "descending"), ("id", "ascending")])
        query = matches.column("query").to_numpy()
        return matches.filter(pa.array(np.arange(len(query)) - np.searchsorted(query, query) < k))

    key = ["group", "part"]
    found = asking.select(*key, "id", "vector", "leaves").groupBy(*key).cogroup(
        stored.select(*key, "id", "vector", "leaf").groupBy(*key)).applyInArrow(search, "query long, id long, score double")
    return _ranked(found, k).select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score")
