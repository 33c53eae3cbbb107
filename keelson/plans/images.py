"""Image rollout jobs over ``instances``, ``manifest_docs``, ``images``, ``scaling_groups``, ``volumes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import images as I
from keelson.session import new_run_folder
from keelson.sources import manifest as M
from keelson.sources.tables import Tables


def manifest_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Flatten the manifest documents; documents that do not parse go to ``<out>/quarantine``."""
    rows, bad = M.manifest_ingest(Tables(spark, folder).manifest_docs)
    out = out or new_run_folder(spark, "manifest-ingest")
    bad.write.parquet(f"{out}/quarantine")
    return rows


def manifest_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = M.manifest_ingest(Tables(spark, folder).manifest_docs)
    return I.manifest_conflicts(rows)


def latest_image_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return I.latest_image_lookup(t.instances, t.manifest_docs).select(
        "instance_id", "account_name", "latest_image_id")


def image_name_lookup(spark: SparkSession, folder: str, owned_only: bool = False) -> DataFrame:
    t = Tables(spark, folder)
    return I.image_name_lookup(t.instances, t.images, owned_only)


def image_drift(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return I.image_drift(I.latest_image_lookup(t.instances, t.manifest_docs))


def image_outdated_since(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return I.image_outdated_since(t.instances, t.manifest_docs)


def image_usage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return I.image_usage(t.images, t.instances)


def image_rollout(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Plan the rollout and write it, with the set-aside manifest documents, under ``out``."""
    t = Tables(spark, folder)
    out = out or new_run_folder(spark, "image-rollout")
    _, bad = M.manifest_ingest(t.manifest_docs)
    bad.write.parquet(f"{out}/quarantine")
    plan = I.image_rollout(t.instances, t.manifest_docs, t.images, t.scaling_groups, t.volumes)
    plan.write.parquet(f"{out}/rollout_plan")
    return spark.read.parquet(f"{out}/rollout_plan")


def launch_config_check(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    plan = I.image_rollout(t.instances, t.manifest_docs, t.images, t.scaling_groups, t.volumes)
    return I.launch_config_check(plan, t.scaling_groups)


def volume_detach_plan(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    drift = I.image_drift(I.latest_image_lookup(t.instances, t.manifest_docs))
    return I.volume_detach_plan(drift, t.instances, t.volumes, t.status_log)
