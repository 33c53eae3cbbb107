"""Sharding by longest-processing-time scheduling.

Documents with equal texts form a group that must stay together. Groups are sorted by size and each
goes to the shard with the least bytes so far, found through a heap. Only groups above a fixed share
of the total are scheduled one by one; there can be no more of them than the inverse of that share.
All smaller groups are first thrown into a fixed number of bundles by a hash of their text, and each
bundle is scheduled like a group. The schedule is therefore bounded, however many documents there are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.ranks import number_in_groups
from keelson.session import cut_lineage

BUNDLES_PER_SHARD = 256
OVERHEAD_BYTES = 8


def longest_first(sizes: list[tuple[int, str]], n_shards: int) -> dict[str, int]:
    """Shard of each (size, name): the largest first, each to the least-loaded shard."""
    heap = [(0, shard) for shard in range(n_shards)]
    placed = {}
    for size, name in sorted(sizes, key=lambda x: (-x[0], x[1])):
        load, shard = heap[0]
        placed[name] = shard
        heapq.heapreplace(heap, (load + size, shard))
    return placed


def shard_documents(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``, ``shard`` and ``slot``.

    Shards are as equal in bytes as whole groups of equal texts allow. Slots count the rows of a
    shard from 0 without gaps. Null texts count as empty; repeated rows each get a slot.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bundles = n_shards * BUNDLES_PER_SHARD
    rows = cut_lineage(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.sha2(text, 256).alias("group"),
        F.spark_partition_id().alias("part")))
    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64("group"), F.lit(bundles)).cast("string"))
    groups = cut_lineage(rows.groupBy("group").agg(F.sum("size").alias("size")))
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = groups.where(F.col("size") * bundles > total)
    small = groups.where(F.col("size") * bundles <= total).groupBy(bundle.alias("group")).agg(F.sum("size").alias("size"))
    sizes = [(r["size"], r["group"]) for r in large.unionByName(small).toLocalIterator()]
    spark = docs.sparkSession
    placed = F.broadcast(spark.createDataFrame(list(longest_first(sizes, n_shards).items()), "unit string, shard int"))

    # At most ``bundles`` large groups and as many bundles: both lookups are broadcast.
    own = placed.select(F.col("unit").alias("group"), F.col("shard").alias("own_shard"))
    by_bundle = placed.select(F.col("unit").alias("bundle"), F.col("shard").alias("bundle_shard"))
    sharded = rows.join(own, "group", "left").withColumn("bundle", bundle).join(by_bundle, "bundle", "left").select(
        "id", "size", "text_crc32", "part", F.coalesce("own_shard", "bundle_shard").alias("shard"))
    return number_in_groups(sharded, "shard", "part", ["id", "text_crc32"], "slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")
