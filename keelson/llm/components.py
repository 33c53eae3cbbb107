"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import new_run_folder


def smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids in the links (a, b) of one task, and for each the smallest id that these links reach."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[:len(a)], at[len(a):]
    label = np.arange(len(ids))
    while True:
        low, high = np.minimum(label[left], label[right]), np.maximum(label[left], label[right])
        if (low == high).all():
            return ids, ids[label]
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]


def _stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to the shared folder and read again, so that its size is known to later joins."""
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (a, b): the smallest id that links reach.

    In each round every node joins the neighbour that comes first in an order drawn for the round. Groups that
    joined become one node: links take over its id, links within a group and repeated ones go. So the links shrink by a
    share in every round, whatever the graph looks like. Both inputs of every join are stored tables, so
    adaptive execution can split nodes with very many links.
    """
    folder = new_run_folder(links.sparkSession, "components")

    def distinct(ends: DataFrame, number: int) -> DataFrame:
        return _stored(ends.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                       f"{folder}/links-{number}")

    left, rounds = distinct(links, 0), []
    while not rounds or not left.isEmpty():
        number = len(rounds)
        place = F.xxhash64("b", F.lit(number))
        first = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b"))).groupBy("a").agg(
            F.min(place).alias("place"), F.min_by("b", place).alias("b"))
        head = F.when(F.col("place") < F.xxhash64("a", F.lit(number)), F.col("b")).otherwise(F.col("a"))
        heads = _stored(first.select(F.col("a").alias("id"), head.alias("head")), f"{folder}/heads-{number}")
        rounds.append(heads)
        ends = left.join(heads.select(F.col("id").alias("a"), F.col("head").alias("c")), "a").join(
            heads.select(F.col("id").alias("b"), F.col("head").alias("d")), "b")
        left = distinct(ends.select(F.col("c").alias("a"), F.col("d").alias("b")), number + 1)

    def follow(later: DataFrame, heads: DataFrame) -> DataFrame:
        beyond = later.select(F.col("id").alias("head"), F.col("head").alias("last"))
        return heads.join(beyond, "head", "left").select("id", F.coalesce("last", "head").alias("head"))

    groups = _stored(reduce(follow, reversed(rounds)), f"{folder}/groups")
    return groups.join(groups.groupBy("head").agg(F.min("id").alias("component")), "head").select("id", "component")
