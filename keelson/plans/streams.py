"""Streaming jobs run to completion over the tables' files, and the daily inventory merge.

``out`` names the folder of a job's store and checkpoint; a job started again with the same one goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators.inventory import merge_days, snapshot_store
from keelson.session import new_run_folder
from keelson.sources.tables import Tables
from keelson.streaming import jobs as J
from keelson.streaming.state import file_stream, merge_available

BACKLOG_DAYS = 28  # merged together while a store catches up


def readiness_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or new_run_folder(spark, "readiness-stream")
    store = J.poll_store(spark, f"{out}/store")
    merge_available(file_stream(spark, folder, "status_log"), store, f"{out}/checkpoint")
    return J.readiness(store.read())


def snapshot_listing_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The inventory that :func:`snapshot_inventory_upsert` keeps, from a stream of listing rows."""
    out = out or new_run_folder(spark, "listing-stream")
    store = snapshot_store(spark, f"{out}/store")
    merge_available(file_stream(spark, folder, "snapshots"), store, f"{out}/checkpoint")
    return store.read().select("snapshot_id", "state", "listed_at")


def backup_freshness_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or new_run_folder(spark, "freshness-stream")
    store = J.owned_snapshot_store(spark, f"{out}/store")
    merge_available(J.owned_snapshots(file_stream(spark, folder, "snapshots")), store, f"{out}/checkpoint")
    return J.freshness(store.read())


def snapshot_inventory_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the snapshot listings into a stored inventory in order of their days, and return it."""
    store = snapshot_store(spark, out or new_run_folder(spark, "snapshot-inventory"))
    merge_days(Tables(spark, folder).snapshots, store, BACKLOG_DAYS)
    return store.read()
