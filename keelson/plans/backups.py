"""Backup jobs over ``instances``, ``snapshots`` and ``volumes`` for the day ``AS_OF``."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import snapshots as S
from keelson.operators.ledger import ActionLedger
from keelson.operators.lineage import copy_chain_origin as _copy_chain_origin
from keelson.plans import AS_OF, BUSIEST_SERVER, OBSERVED_END, OBSERVED_START
from keelson.session import new_run_folder
from keelson.sources.tables import Tables


def snapshot_exists(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.snapshot_exists(t.instances, t.snapshots, AS_OF).select(
        "instance_id", "kind", "snapshot_name", "source_region", "exists")


def backup_actions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.backup_actions(t.instances, t.snapshots, t.volumes, AS_OF)


def replication_actions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.replication_actions(t.instances, t.snapshots, AS_OF)


def purge_actions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.purge_actions(t.instances, t.snapshots, AS_OF, gated=True)


def purge_actions_ungated(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.purge_actions(t.instances, t.snapshots, AS_OF, gated=False)


def purge_by_instance_retention(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.purge_by_instance_retention(t.instances, t.snapshots, AS_OF)


def retention_what_if(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.retention_what_if(t.instances, t.snapshots, t.snapshot_sizes, AS_OF)


def expired_snapshot_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.expired_snapshot_summary(purge_actions_ungated(spark, folder))


def backup_status(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.backup_status(S.snapshot_exists(t.instances, t.snapshots, AS_OF))


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    ex = S.snapshot_exists(t.instances, t.snapshots, AS_OF)
    actions = S.backup_actions(t.instances, t.snapshots, t.volumes, AS_OF, exists=ex)
    return S.run_report(ex, actions, AS_OF)


def backup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.backup_coverage(t.instances, t.snapshots, AS_OF, days=3)


def backup_coverage_by_group(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.backup_coverage_by_group(t.instances, S.snapshot_exists(t.instances, t.snapshots, AS_OF))


def backup_gap_days(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.backup_gap_days(t.instances, t.snapshots, OBSERVED_START, OBSERVED_END)


def copy_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.copy_gaps(t.instances, t.snapshots, AS_OF)


def copy_lag(spark: SparkSession, folder: str) -> DataFrame:
    return S.copy_lag(Tables(spark, folder).snapshots)


def copy_chain_origin(spark: SparkSession, folder: str) -> DataFrame:
    cur = S.current_rows(Tables(spark, folder).snapshots, ["snapshot_id", "source_snapshot_id", "listed_at", "state"])
    return _copy_chain_origin(cur)


def snapshot_current_state(spark: SparkSession, folder: str) -> DataFrame:
    return S.snapshot_current_state(Tables(spark, folder).snapshots)


def snapshot_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    cur = S.current_rows(Tables(spark, folder).snapshots,
                         ["snapshot_id", "kind", "region", "instance_name", "name", "created_at", "listed_at", "state"])
    return S.snapshot_daily_counts(cur)


def approx_snapshot_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    cur = S.current_rows(Tables(spark, folder).snapshots, ["snapshot_id", "region", "kind", "created_at"])
    return S.snapshot_age_quantiles(cur, AS_OF)


def late_listings(spark: SparkSession, folder: str) -> DataFrame:
    return S.late_listings(Tables(spark, folder).snapshots, dt.timedelta(days=1))


def orphan_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    cur = S.current_rows(t.snapshots, ["snapshot_id", "kind", "region", "instance_name", "volume_id"])
    return S.orphan_snapshots(cur, t.db_instances, t.volumes)


def snapshot_listing_both_regions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.snapshot_listing_both_regions(t.instances, t.snapshots)


def manual_db_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return S.manual_db_snapshots(Tables(spark, folder).snapshots, BUSIEST_SERVER)


def tag_prefix_filter(spark: SparkSession, folder: str) -> DataFrame:
    return S.name_prefix_filter(Tables(spark, folder).snapshots, BUSIEST_SERVER)


def retention_filter(spark: SparkSession, folder: str) -> DataFrame:
    return S.retention_filter(Tables(spark, folder).snapshots, AS_OF, 7)


def apply_tags(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.apply_tags(t.instances, t.snapshots)


def snapshot_storage_by_server(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.storage_by_server(t.snapshots, t.snapshot_sizes)


def stack_recovery_plan(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.recovery_plan(t.instances, t.snapshots)


def daily_snapshot_run(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                       out: str | None = None) -> DataFrame:
    """The daily backup run over the whole fleet.

    Decides, per server, whether today's snapshots exist, then writes the backup, replication and purge action
    tables and the run report to a folder of its own under ``out``, and returns one summary row per server.
    Actions are recorded in the ledger of ``out``: run again on the same day, the job plans none of them anew.
    Snapshot existence and current snapshot rows are computed once and shared by all rules.
    """
    t = Tables(spark, folder)
    out = out or new_run_folder(spark, "daily-snapshot-run")
    run, ledger = f"{out}/run-{uuid.uuid4().hex}", ActionLedger(spark, f"{out}/ledger", as_of)
    instances, snapshots = t.instances, t.snapshots
    ex = S.snapshot_exists(instances, snapshots, as_of)
    ex.write.parquet(f"{run}/exists")
    ex = spark.read.parquet(f"{run}/exists")
    current = S.current_rows(snapshots, ["snapshot_id", "kind", "region", "instance_name", "name",
                                         "snapshot_type", "state", "created_at", "listed_at"])
    current.write.parquet(f"{run}/current_snapshots")
    current = spark.read.parquet(f"{run}/current_snapshots")
    backups = ledger.record("backup", S.backup_actions(instances, snapshots, t.volumes, as_of, exists=ex),
                            ["instance_id", "kind", "volume_id"], f"{run}/backup_actions")
    copies = ledger.record("replication", S.replication_actions(instances, snapshots, as_of, current=current),
                           ["instance_id", "snapshot_id"], f"{run}/replication_actions")
    purges = S.purge_actions(instances, snapshots, as_of, gated=True, exists=ex, current=current).withColumn("action", F.lit("delete"))
    purges = ledger.record("purge", purges, ["instance_id", "snapshot_id"], f"{run}/purge_actions")
    S.run_report(ex, backups, as_of).write.parquet(f"{run}/run_report")

    def per_instance(actions: DataFrame, action: str, name: str) -> DataFrame:
        return actions.where(F.col("action") == action).groupBy("instance_id").agg(F.count(F.lit(1)).alias(name))

    flags = ex.groupBy("instance_id", "instance_name", "snapshot_name").agg(
        F.max(F.when(F.col("kind") == "db", F.col("exists"))).alias("db_exists"),
        F.max(F.when(F.col("kind") == "volume", F.col("exists"))).alias("volume_exists"))
    summary = (flags
               .join(per_instance(backups, "create", "n_create"), "instance_id", "left")
               .join(per_instance(copies, "copy", "n_copy"), "instance_id", "left")
               .join(per_instance(purges, "delete", "n_purge"), "instance_id", "left"))
    return summary.select(
        "instance_id", "instance_name", "snapshot_name", "db_exists", "volume_exists",
        ((F.col("db_exists").cast("int") + F.col("volume_exists").cast("int")) * 2).cast("int").alias("status_code"),
        F.coalesce("n_create", F.lit(0)).cast("long").alias("n_create"),
        F.coalesce("n_copy", F.lit(0)).cast("long").alias("n_copy"),
        F.coalesce("n_purge", F.lit(0)).cast("long").alias("n_purge"))
