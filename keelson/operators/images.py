"""Image rollout rules: which servers run an outdated image and what to change.

The manifest names the latest image per (account, region); the newest
parseable document wins, and inside it the last matching entry wins. The
manifest and image tables are small reference tables; the per-server work is
equi-joins, so it scales with the fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.tags import first_tag_value
from keelson.operators.fleet import latest_volume_rows
from keelson.operators.polling import resource_readiness
from keelson.sources.manifest import account_rows, manifest_rows, parse_manifests

GROUP_TAG = "aws:autoscaling:groupName"


def _latest_document(parsed: DataFrame) -> DataFrame:
    """The doc_id of the parseable document with the greatest (fetched_at, doc_id)."""
    return (parsed.where(F.col("parseable"))
            .agg(F.max_by("doc_id", F.struct("fetched_at", "doc_id")).alias("latest_doc"))
            .where(F.col("latest_doc").isNotNull()))


def latest_image_lookup(instances: DataFrame, manifest_docs: DataFrame) -> DataFrame:
    """Per server: account name and latest image for its account and region."""
    parsed = parse_manifests(manifest_docs)
    latest = _latest_document(parsed)
    accounts = account_rows(parsed).join(latest, F.col("doc_id") == F.col("latest_doc"), "left_semi")
    names = accounts.groupBy("account_number").agg(
        F.max_by("account_name", "account_pos").alias("account_name"))
    regions = manifest_rows(parsed).join(latest, F.col("doc_id") == F.col("latest_doc"), "left_semi")
    images = regions.groupBy(F.col("account_number").alias("i_acct"), F.col("region_name").alias("i_region")).agg(
        F.max_by("latest_image_id", F.struct("account_pos", "region_pos")).alias("latest_image_id"))
    inst = instances.select("instance_id", "account_number", "region", "current_image_id")
    j = (inst.join(names, "account_number", "left")
         .join(images, (F.col("i_acct") == F.col("account_number")) & (F.col("i_region") == F.col("region")), "left"))
    return j.select("instance_id", "account_name", "latest_image_id", "current_image_id")


def image_name_lookup(instances: DataFrame, images: DataFrame, owned_only: bool = False) -> DataFrame:
    """Per server: the name of its current image in the image table (null if absent)."""
    img = images.select(F.col("image_id").alias("img_id"), F.col("name").alias("image_name"), "owner_id")
    cond = F.col("img_id") == F.col("current_image_id")
    if owned_only:
        cond = cond & (F.col("owner_id") == F.col("account_number"))
    return (instances.select("instance_id", "current_image_id", "account_number")
            .join(img, cond, "left")
            .select("instance_id", "current_image_id", "image_name"))


def image_drift(lookup: DataFrame) -> DataFrame:
    """Servers whose current image differs from the manifest's latest (null current counts)."""
    differs = F.col("current_image_id").isNull() | (F.col("current_image_id") != F.col("latest_image_id"))
    return (lookup.where(F.col("latest_image_id").isNotNull() & differs)
            .select("instance_id", "current_image_id", "latest_image_id"))


def image_outdated_since(instances: DataFrame, manifest_docs: DataFrame) -> DataFrame:
    """Per server on an outdated image: since when the manifests name another one, and how many it has missed.

    The time runs from the first document that names another image after the last one that named the
    server's own. Documents that name no image for the server's account and region change nothing, but if the
    newest document names none, the server isn't outdated.
    """
    parsed = parse_manifests(manifest_docs)
    place = ["account_number", "region_name"]
    named = (manifest_rows(parsed).groupBy("doc_id", "fetched_at", *place)
             .agg(F.max_by("latest_image_id", F.struct("account_pos", "region_pos")).alias("image"))
             .where(F.col("image").isNotNull()))
    latest = (named.join(_latest_document(parsed), F.col("doc_id") == F.col("latest_doc"), "left_semi")
              .select(*place, F.col("image").alias("latest_image_id")))
    # Only documents that change the image are kept, so a place has as many entries as it had images.
    before = F.lag("image").over(Window.partitionBy(*place).orderBy("fetched_at", "doc_id"))
    changes = (named.withColumn("before", before).where(~F.col("image").eqNullSafe(F.col("before")))
               .groupBy(*place).agg(F.array_sort(F.collect_list(F.struct("fetched_at", "doc_id", "image"))).alias("changes")))
    history = latest.join(changes, place)
    servers = instances.select("instance_id", "account_number", F.col("region").alias("region_name"), "current_image_id")
    outdated = servers.join(history, place).where(~F.col("current_image_id").eqNullSafe(F.col("latest_image_id")))
    last_own = F.array_max(F.transform("changes", lambda change, i: F.when(change["image"] == F.col("current_image_id"), i + 1).otherwise(0)))
    missed = outdated.withColumn("missed", F.slice("changes", last_own + 1, F.size("changes")))
    return missed.select("instance_id", "current_image_id", "latest_image_id",
                         F.col("missed")[0]["fetched_at"].alias("outdated_since"),
                         F.size(F.array_distinct("missed.image")).alias("images_missed"))


def image_usage(images: DataFrame, instances: DataFrame) -> DataFrame:
    """Servers running each image, including images nobody runs."""
    used = instances.groupBy(F.col("current_image_id").alias("img")).agg(F.count(F.lit(1)).alias("instances"))
    return (images.select("image_id", "name").join(used, F.col("image_id") == F.col("img"), "left")
            .select("image_id", "name", F.coalesce(F.col("instances"), F.lit(0)).cast("long").alias("instances")))


def detach_candidates(volumes: DataFrame) -> DataFrame:
    """(volume, server) where the volume's AMI_AUTOMATE tag (first entry) names the server."""
    return (volumes.select("volume_id", first_tag_value("tags", "AMI_AUTOMATE").alias("owner"))
            .where(F.col("owner").isNotNull()).distinct())


def image_rollout(instances: DataFrame, manifest_docs: DataFrame, images: DataFrame,
                  scaling_groups: DataFrame, volumes: DataFrame) -> DataFrame:
    """Per drifted server: new launch configuration, its group, the old configuration and volumes to detach."""
    drift = image_drift(latest_image_lookup(instances, manifest_docs))
    inst = instances.select("instance_id", "instance_name", first_tag_value("tags", GROUP_TAG).alias("group_name"))
    img = images.select(F.col("image_id").alias("img_id"), F.col("name").alias("new_image_name"))
    groups = scaling_groups.select(F.col("group_name").alias("g_name"), F.col("launch_config").alias("old_config"))
    vols = (detach_candidates(volumes).groupBy("owner")
            .agg(F.array_sort(F.collect_set("volume_id")).alias("vols")))
    j = (drift.join(inst, "instance_id")
         .join(img, F.col("img_id") == F.col("latest_image_id"), "left")
         .join(groups, F.col("g_name") == F.col("group_name"), "left")
         .join(vols, F.col("owner") == F.col("instance_name"), "left"))
    return j.select(
        "instance_id", "instance_name", "current_image_id", F.col("latest_image_id").alias("new_image_id"),
        "new_image_name",
        F.concat(F.col("instance_name"), F.lit("-lc-"), F.col("new_image_name")).alias("new_config"),
        "group_name", "old_config",
        F.coalesce(F.col("vols"), F.array().cast("array<string>")).alias("detach_volumes"))


def launch_config_check(rollout: DataFrame, scaling_groups: DataFrame) -> DataFrame:
    """Per drifted server: does its scaling group already use the new launch configuration?"""
    groups = scaling_groups.select(F.col("group_name").alias("g_name"), F.col("launch_config").alias("lc"))
    j = rollout.join(groups, F.col("g_name") == F.col("group_name"), "left")
    applied = F.coalesce(F.col("lc") == F.col("new_config"), F.lit(False))
    return (j.groupBy("instance_id", "group_name", "new_config")
            .agg(F.max(applied).alias("applied")))


def volume_detach_plan(drift: DataFrame, instances: DataFrame, volumes: DataFrame,
                       status_log: DataFrame) -> DataFrame:
    """Per drifted server and AMI_AUTOMATE volume: is the volume already detached (ready)?"""
    inst = drift.select("instance_id").join(instances.select("instance_id", "instance_name"), "instance_id")
    vols = detach_candidates(volumes)
    planned = inst.join(vols, F.col("owner") == F.col("instance_name"))
    # Only the polls of these volumes are reduced, not the whole log.
    polls = status_log.join(planned.select(F.col("volume_id").alias("resource_id")), "resource_id", "left_semi")
    ready = resource_readiness(polls).select(F.col("resource_id").alias("rid"), "ready")
    j = planned.join(ready, F.col("rid") == F.col("volume_id"), "left")
    return j.select("instance_id", "volume_id", F.coalesce(F.col("ready"), F.lit(False)).alias("detached"))


def manifest_conflicts(rows: DataFrame) -> DataFrame:
    """(document, account, region) listed more than once: distinct images and the winning one."""
    return (rows.groupBy("doc_id", "account_number", "region_name")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.array_sort(F.collect_set("latest_image_id")).alias("images"),
                 F.max_by("latest_image_id", F.struct("account_pos", "region_pos")).alias("winner"))
            .where(F.col("n") > 1)
            .select("doc_id", "account_number", "region_name", "images", "winner"))
