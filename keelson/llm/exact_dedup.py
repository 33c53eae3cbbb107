"""Exact duplicates by deterministic block naming.

Every text, lower-cased for A-Z only, is cut into blocks of a fixed number of bytes. The distinct
blocks are sorted and numbered, so that equal blocks carry the same integer and different blocks
never do. Then the names of adjacent blocks are paired and the distinct pairs are numbered in the
same way, level by level, until one name is left per document. Two texts are equal exactly when
they have the same number of blocks and the same last name.

Only distinct blocks are shuffled as text, after each task has removed its own repeats, so a text
that a third of all documents share costs one row per task. Occurrences find their block's name by
a 64-bit hash; blocks that share a hash but differ are found and matched by their content instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.session import cut_lineage

BLOCK_BYTES = 16_384
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _numbered(distinct: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct rows with an integer name each; sorting first makes a repeated task give the same names."""
    return distinct.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())


def _block_names(blocks: DataFrame, occurrences: DataFrame) -> DataFrame:
    """occurrences (row, text_sha256, n, pos, hash) with the name of each block; blocks (text_sha256, pos, hash, block)."""
    distinct = blocks.select("hash", "block").distinct()
    names = cut_lineage(_numbered(distinct, ["hash", "block"]).select("hash", "name"))
    clashing = cut_lineage(names.groupBy("hash").count().where("count > 1").select("hash"))
    named = occurrences.join(names, "hash")
    if clashing.isEmpty():
        return named.select("row", "n", "pos", "name")
    # Different blocks with one hash: name these by content, with negative numbers.
    unclear = blocks.join(clashing, "hash", "left_semi")
    by_content = cut_lineage(_numbered(unclear.select("block").distinct(), ["block"])
                             .select("block", (-1 - F.col("name")).alias("name")))
    exact = unclear.join(by_content, "block").select("text_sha256", "pos", "name").distinct()
    clear = named.join(clashing, "hash", "left_anti").select("row", "n", "pos", "name")
    rest = occurrences.join(clashing, "hash", "left_semi").join(exact, ["text_sha256", "pos"])
    return clear.unionByName(rest.select("row", "n", "pos", "name"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = BLOCK_BYTES, block_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per input row: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of rows with equal texts the one with the largest id is kept (a null id counts as smallest; of
    rows that also share the id, one). A null text equals an empty one. Other columns are ignored.
    """
    text = docs.select(F.col(id_col).alias("id"), lower_ascii(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    data = F.col("text").cast("binary")
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.octet_length("text") - 1) / block_bytes)).cast("int"))
    blocks = text.withColumn("row", F.monotonically_increasing_id()).select("id", "row", "text", F.transform(
        starts, lambda i: F.substring(data, i * block_bytes + 1, F.lit(block_bytes))).alias("blocks"))
    rows = cut_lineage(blocks.select("id", "row", F.sha2("text", 256).alias("text_sha256"),
                                     F.transform("blocks", lambda b: block_hash(b)).alias("hashes")))

    placed = blocks.select(F.sha2("text", 256).alias("text_sha256"), F.posexplode("blocks").alias("pos", "block"))
    occurrences = rows.select("row", "text_sha256", F.size("hashes").alias("n"), F.posexplode("hashes").alias("pos", "hash"))
    state = cut_lineage(_block_names(placed.withColumn("hash", block_hash(F.col("block"))), occurrences))
    done = [state.where("n = 1").select("row", F.lit(0).alias("level"), "name")]
    level, open_ = 0, state.where("n > 1")
    while not open_.isEmpty():
        level += 1
        even = F.col("pos") % 2 == 0
        pairs = cut_lineage(open_.groupBy("row", "n", F.floor(F.col("pos") / 2).alias("pos")).agg(
            F.max(F.when(even, F.col("name"))).alias("left"), F.max(F.when(~even, F.col("name"))).alias("right"))
            .withColumn("single", F.col("right").isNull()).fillna(0, ["right"]))
        keys = ["left", "right", "single"]
        names = cut_lineage(_numbered(pairs.select(*keys).distinct(), keys))
        state = cut_lineage(pairs.join(names, keys).select(
            "row", F.ceil(F.col("n") / 2).cast("int").alias("n"), "pos", "name"))
        done.append(state.where("n = 1").select("row", F.lit(level).alias("level"), "name"))
        open_ = state.where("n > 1")

    identity = done[0]
    for more in done[1:]:
        identity = identity.unionByName(more)
    identified = cut_lineage(rows.select("id", "row", "text_sha256").join(identity, "row"))
    groups = cut_lineage(identified.groupBy("level", "name").agg(
        F.max(F.struct("id", "row")).alias("last"), F.count("*").alias("group_size")))
    return identified.join(groups, ["level", "name"]).select(
        F.col("id").alias(id_col), F.col("last.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256")
