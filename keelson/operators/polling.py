"""Readiness of resources from a polling log.

The log holds polls of snapshots and volumes waiting to become ready. Rows
can repeat, arrive late or out of order; the decision for a resource uses its
latest poll by (ts, seq), then received_at, then state. Per-resource
aggregates use map-side partial aggregation, so one resource polled very
often does not put all its rows through one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.timefn import MICROS_PER_SECOND, whole_seconds

# The state that means "ready", per resource kind.
READY_STATES = {"db_snapshot": "available", "volume": "available", "volume_snapshot": "completed"}


def is_ready_poll(kind: Column, state: Column) -> Column:
    norm = F.lower(F.trim(state))
    cond = None
    for k, s in READY_STATES.items():
        c = (kind == F.lit(k)) & (norm == F.lit(s))
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def resource_readiness(status_log: DataFrame) -> DataFrame:
    """Per resource: its latest poll's time and state, and whether that state is ready."""
    order = F.struct("ts", "seq", "received_at", "state")
    latest = (status_log.groupBy("resource_id")
              .agg(F.max_by(F.struct("kind", "ts", "state"), order).alias("r")))
    return latest.select("resource_id", F.col("r.kind").alias("kind"), F.col("r.ts").alias("latest_ts"),
                         F.col("r.state").alias("latest_state"),
                         is_ready_poll(F.col("r.kind"), F.col("r.state")).alias("ready"))


def resource_wait_times(status_log: DataFrame) -> DataFrame:
    """Per resource that became ready: first poll, first ready poll, and seconds between."""
    ready = is_ready_poll(F.col("kind"), F.col("state"))
    agg = (status_log.groupBy("resource_id")
           .agg(F.min("ts").alias("first_ts"), F.min(F.when(ready, F.col("ts"))).alias("ready_ts")))
    return (agg.where(F.col("ready_ts").isNotNull())
            .select("resource_id", "first_ts", "ready_ts",
                    whole_seconds(F.col("first_ts"), F.col("ready_ts")).alias("wait_seconds")))


def wait_history(status_log: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Every wait: polls of one resource and kind, none more than ``gap_seconds`` after the one before it.

    Rows with the same ``poll_id`` count once. ``ready_at`` is the first poll in the ready state, null if
    the wait never got there. Polls in one time slot as long as the gap always share a wait, so they are
    counted before any are put in order: a busy resource then has one row per slot, however often it is polled.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    polls = status_log.select("poll_id", "resource_id", "kind", "ts", "state").dropDuplicates(["poll_id"])
    ready = is_ready_poll(F.col("kind"), F.col("state"))
    slots = (polls.groupBy("resource_id", "kind", F.expr(f"unix_micros(ts) div {gap}").alias("slot"),
                           (F.unix_micros("ts") < 0).alias("before_epoch"))
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"),
                  F.min(F.when(ready, F.col("ts"))).alias("ready")))
    in_order = Window.partitionBy("resource_id", "kind").orderBy("first")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = slots.withColumn("starts", F.when(pause <= gap, 0).otherwise(1))
    waits = starts.withColumn("wait", F.sum("starts").over(in_order))
    return waits.groupBy("resource_id", "kind", "wait").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("polls"),
        F.min("ready").alias("ready_at")).drop("wait")
