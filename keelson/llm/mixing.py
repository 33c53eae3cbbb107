"""Mixing sources to target weights with hash-threshold histograms.

Each source gets a token budget. A document's place in its source is a hash of its id, so taking
"all documents whose hash is below a threshold" is a fair, repeatable choice that needs no sorting.
The threshold comes from a histogram of tokens by source and leading hash bits: the bucket where the
running sum crosses the budget is the only one that is looked at again, with the next bits, until it
holds a single hash. Larger budgets have larger thresholds, so their mixes contain the smaller ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BUCKET_BITS = 12
HASH_BITS = 60


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, total_share: float = 1.0, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Budgets of sources (source, source_size): shares by weight, at most ``max_repeats`` times a source.

    Weights are dealt out in order of the source names, null last, and repeat. What a source can't
    use is shared by weight among the others. The window runs over one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(ordered) - 1) % len(weights) + 1).cast("int"))
    capped = sizes.select("source", "source_size", weight.alias("weight"),
                          (F.col("source_size") * float(max_repeats)).alias("cap"))
    # In order of cap / weight, the first source that its fair share of the rest doesn't fill sets
    # the rate at which it and all later sources are served.
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * total_share
    rated = capped.withColumn("rate", (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                              / F.sum("weight").over(after)).withColumn("place", F.row_number().over(by_need))
    rate = F.min(F.when(F.col("rate") <= F.col("cap") / F.col("weight"), F.struct("place", "rate"))).over(
        Window.partitionBy())["rate"]
    return rated.select("source", "source_size", F.least(
        "cap", F.coalesce(rate * F.col("weight"), F.col("cap"))).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                total_share: float = 1.0, weights: tuple[float, ...] = WEIGHTS,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per document: id, ``size`` in words, ``source_size``, ``target`` of its source, ``taken`` words.

    ``taken`` is the size times the number of times the mix holds the document. A target above the
    source's size takes every document whole as often as it fits and fills up by threshold. The
    boundary document is taken when that brings the source nearer to its target. Null texts have
    size 0; a null source is a source of its own; rows that share an id are taken or left together.
    """
    base = cut_lineage(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - HASH_BITS).alias("hash")))
    sizes = base.groupBy("source").agg(F.sum("size").alias("source_size"))
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    plans = cut_lineage(source_targets(sizes, total_share, weights, max_repeats).withColumn("full", full))

    # open: per source the boundary bucket (its first bits) and the budget left for it.
    open_ = plans.select("source", F.lit(0).cast("long").alias("prefix"),
                         (F.col("target") - F.col("full") * F.col("source_size")).alias("left"))
    inside, thresholds = base.select("source", "size", "hash").where("size > 0"), []
    for low in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        buckets = inside.groupBy("source", F.shiftright("hash", low).alias("bucket")).agg(
            F.sum("size").alias("tokens"), F.min("hash").alias("first"), F.max("hash").alias("last"))
        running = Window.partitionBy("source").orderBy("bucket")
        cum = buckets.withColumn("until", F.sum("tokens").over(running))
        crossing = cum.alias("c").join(open_.alias("o"), F.col("c.source").eqNullSafe(F.col("o.source"))).where(
            "until > left").groupBy("c.source").agg(F.min(F.struct(
                "bucket", (F.col("left") - F.col("until") + F.col("tokens")).alias("left"), "tokens", "first", "last")).alias("b"))
        found = cut_lineage(crossing.select("source", "b.*"))
        single = F.col("first") == F.col("last")
        thresholds.append(found.where(single).select("source", F.when(
            F.col("left") * 2 >= F.col("tokens"), F.col("first") + 1).otherwise(F.col("first")).alias("threshold")))
        open_ = found.where(~single).select("source", F.col("bucket").alias("prefix"), "left")
        if open_.isEmpty():
            break
        at = open_.select(F.col("source").alias("at_source"), "prefix")
        inside = inside.join(at, F.col("source").eqNullSafe(F.col("at_source"))
                             & (F.shiftright("hash", low) == F.col("prefix")), "left_semi")

    limit = thresholds[0]
    for more in thresholds[1:]:
        limit = limit.unionByName(more)
    limit = limit.select(F.col("source").alias("limit_source"), "threshold")
    per_source = cut_lineage(plans.join(limit, F.col("source").eqNullSafe(F.col("limit_source")), "left").select(
        F.col("source").alias("plan_source"), "source_size", "target", "full", "threshold"))
    # Without a crossing the rest of the budget is at least the whole source: nothing or all of it.
    extra = F.when(F.col("threshold").isNotNull(), (F.col("hash") < F.col("threshold")).cast("long")).otherwise(0)
    return base.join(per_source, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * (F.col("full") + extra)).alias("taken"))
