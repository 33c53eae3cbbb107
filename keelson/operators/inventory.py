"""Stored current-state inventory of snapshots, one row per snapshot, merged day by day.

The row with the greatest (listed_at, state) stays. That choice doesn't depend on the order or number of merges, so
late rows, repeated rows and reruns are all safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.timefn import utc_date
from keelson.sources.keyed_store import KeyedStore

INVENTORY_SCHEMA = ("snapshot_id string, kind string, region string, instance_name string, volume_id string, name string, "
                    "snapshot_type string, state string, created_at timestamp, listed_at timestamp")


def snapshot_store(spark: SparkSession, path: str) -> KeyedStore:
    return KeyedStore(spark, path, INVENTORY_SCHEMA, key=["snapshot_id"], order=["listed_at", "state"])


def merge_days(listings: DataFrame, store: KeyedStore, days_at_once: int = 1, max_merges: int | None = None) -> int:
    """Merge the listing into ``store``, one UTC day of ``listed_at`` after the other; return the number of merges.

    Each merge records its days, so a run that was stopped goes on after the last merged day. A day is known by its
    number of rows and a hash over them: one that has got late rows since is merged again. A backlog of many
    days needs fewer merges with ``days_at_once``, still in order of their dates. ``max_merges`` ends a run early.
    """
    day = utc_date(F.col("listed_at"))
    days = listings.groupBy(day.alias("day")).agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("snapshot_id", "listed_at", "state")).alias("hash")).orderBy("day").collect()
    merged = store.merged_batches()
    labels = {r["day"]: f"{r['day']} {r['n']} {r['hash']}" for r in days}
    open_days = [d for d, label in labels.items() if label not in merged]
    steps = [open_days[i:i + days_at_once] for i in range(0, len(open_days), days_at_once)][:max_merges]
    for step in steps:
        store.merge(listings.where(day.isin(step)), [labels[d] for d in step])
    return len(steps)
