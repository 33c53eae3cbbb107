"""Streaming versions of the current-state rules.

Each job has a store that the stream's rows are merged into, and a view of it that equals the batch rule over all
rows seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.polling import is_ready_poll
from keelson.operators.snapshots import snapshot_owner
from keelson.sources.keyed_store import KeyedStore


def poll_store(spark: SparkSession, path: str) -> KeyedStore:
    """The latest poll per resource; late rows with a greater (ts, seq) still win, repeats change nothing."""
    schema = "resource_id string, kind string, ts timestamp, seq long, received_at timestamp, state string"
    return KeyedStore(spark, path, schema, key=["resource_id"], order=["ts", "seq", "received_at", "state"])


def readiness(polls: DataFrame) -> DataFrame:
    return polls.select("resource_id", "kind", F.col("ts").alias("latest_ts"), F.col("state").alias("latest_state"),
                        is_ready_poll(F.col("kind"), F.col("state")).alias("ready"))


def owned_snapshot_store(spark: SparkSession, path: str) -> KeyedStore:
    """The snapshots of each owner name, each with its newest creation time."""
    return KeyedStore(spark, path, "owner_name string, snapshot_id string, created_at timestamp",
                      key=["owner_name", "snapshot_id"], order=["created_at"])


def owned_snapshots(listings: DataFrame) -> DataFrame:
    owner = snapshot_owner(F.col("kind"), F.col("instance_name"), F.col("name")).alias("owner_name")
    return listings.select(owner, "snapshot_id", "created_at").where(F.col("owner_name").isNotNull())


def freshness(owned: DataFrame) -> DataFrame:
    """Per owner name: newest creation time and number of distinct snapshots."""
    return owned.groupBy("owner_name").agg(F.max("created_at").alias("latest_created"), F.count(F.lit(1)).alias("n_snapshots"))
