"""A ledger of planned actions, so that no action is planned twice on one day.

Each rule's actions of a run are written first and count once their row in the log is there. A run that comes
later on the same day gives ``skip`` for every action planned before. After a run that was stopped, the next one
skips what the finished rules had planned, and plans the rest.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.tables import read_if_exists

LOG_SCHEMA = "day date, rule string, path string"
NOT_PLANNED = ("skip", "wait")


class ActionLedger:
    """The ledger in folder ``path``, for one day."""

    def __init__(self, spark: SparkSession, path: str, day: dt.date):
        self.spark, self.path, self.day = spark, path, day

    def planned(self, rule: str) -> DataFrame | None:
        """All actions of ``rule`` planned on this day, by any run; None before the first run."""
        log = read_if_exists(self.spark, f"{self.path}/log", LOG_SCHEMA)
        runs = [] if log is None else log.where((F.col("day") == F.lit(self.day)) & (F.col("rule") == rule)).collect()
        tables = [self.spark.read.parquet(r["path"]) for r in runs]  # one per run of the day
        return reduce(DataFrame.unionByName, tables).where(~F.col("action").isin(*NOT_PLANNED)) if tables else None

    def record(self, rule: str, actions: DataFrame, key: list[str], path: str) -> DataFrame:
        """Write ``actions`` to ``path`` and log them; those planned before, known by ``key``, become ``skip``."""
        before = self.planned(rule)
        if before is not None:
            keys = before.select(*[F.col(c).alias(f"before_{c}") for c in key]).distinct().withColumn("before", F.lit(True))
            same = [actions[c].eqNullSafe(keys[f"before_{c}"]) for c in key]
            actions = actions.join(keys, same, "left").withColumn(
                "action", F.when(F.col("before"), "skip").otherwise(F.col("action"))).select(*actions.columns)
        actions.write.parquet(path)
        self.spark.createDataFrame([(self.day, rule, path)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return self.spark.read.parquet(path)
