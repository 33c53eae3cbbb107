"""Gapless numbers within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_groups(rows: DataFrame, group: str, part: str, order: list[str | Column], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``, in order of ``part``, then ``order``.

    ``part`` splits the rows into parts of bounded size, such as the partitions of a checkpoint: only
    the rows of one group in one part are sorted together, and the sizes of earlier parts are added.
    """
    counts = rows.groupBy(group, part).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, part, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy(group, part).orderBy(*order))
    numbered = rows.withColumn("_rank", rank).join(offsets, [group, part])
    return numbered.withColumn(name, (F.col("_before") + F.col("_rank") - 1).cast("long")).drop("_before", "_rank")
