"""Fleet rules over scaling groups, databases, volumes and server identity documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.tags import (first_tag_value, has_filled_key, has_key, has_tag, has_value,
                                    tag_map, tag_values)

MODES = ("stop", "start")


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")


def split_names(names: str) -> list[str]:
    """Entries of a comma-separated name list, untrimmed; empty entries match nothing."""
    return [n for n in names.split(",") if n != ""]


def names_from_column(df: DataFrame, col: str) -> DataFrame:
    """Distinct list entries, as if the column's values were joined by ',' and split again."""
    return (df.select(F.explode(F.split(F.col(col), ",", -1)).alias("name"))
            .where(F.col("name") != "").distinct())


def _name_set(names: str | list[str] | DataFrame, spark) -> DataFrame:
    if isinstance(names, DataFrame):
        return names.select(F.col(names.columns[0]).alias("name")).where(F.col("name").isNotNull()).distinct()
    entries = split_names(names) if isinstance(names, str) else [n for n in names if n]
    return spark.createDataFrame([(n,) for n in entries], "name string").distinct()


def capacity_actions(scaling_groups: DataFrame, group: str, names: str | list[str] | DataFrame | None = None,
                     mode: str = "stop", name_filter: Column | None = None) -> DataFrame:
    """Scaling groups tagged with ``group`` and a listed Name get capacity 0 (stop) or 1 (start).

    ``names`` is a comma list, a Python list or a one-column DataFrame of
    names. Without it, ``name_filter`` (an expression over a tag value
    ``name``) selects the Name values instead.
    """
    _check_mode(mode)
    tagged = scaling_groups.where(has_tag("tags", "INSTANCE_GROUP", group))
    with_names = tagged.select("group_name", "region", "desired_capacity",
                               F.explode(tag_values("tags", "Name")).alias("name"))
    if names is None:
        if name_filter is None:
            raise ValueError("give names or name_filter")
        matched = with_names.where(name_filter)
    else:
        matched = with_names.join(_name_set(names, scaling_groups.sparkSession), "name", "left_semi")
    groups = matched.dropDuplicates(["group_name"])
    return groups.select("group_name", "region", F.col("desired_capacity").cast("int").alias("old_capacity"),
                         F.lit(0 if mode == "stop" else 1).cast("int").alias("new_capacity"))


def db_power_actions(db_instances: DataFrame, names: str | list[str] | DataFrame | None = None,
                     mode: str = "stop", name_filter: Column | None = None) -> DataFrame:
    """Listed databases: stop when available, start when stopped, otherwise ignore."""
    _check_mode(mode)
    if names is None:
        if name_filter is None:
            raise ValueError("give names or name_filter")
        listed = db_instances.where(name_filter)
    else:
        ns = _name_set(names, db_instances.sparkSession)
        listed = db_instances.join(ns, db_instances.db_instance_id == ns.name, "left_semi")
    wanted, verb = ("available", "stop") if mode == "stop" else ("stopped", "start")
    return listed.select("db_resource_id", "db_instance_id", "region", "status",
                         F.when(F.col("status") == wanted, verb).otherwise("ignore").alias("action"))


def name_list_filter(db_instances: DataFrame, names: str | DataFrame) -> DataFrame:
    """Databases whose identifier equals an entry of a comma-separated list exactly."""
    ns = names if isinstance(names, DataFrame) else _name_set(names, db_instances.sparkSession)
    ns = ns.select(F.col(ns.columns[0]).alias("name"))
    return (db_instances.join(ns, db_instances.db_instance_id == ns.name, "left_semi")
            .select("db_resource_id", "db_instance_id", "region", "status"))


def stack_power_change(instances: DataFrame, scaling_groups: DataFrame, db_instances: DataFrame,
                       group: str, mode: str = "stop", env_level: str = "prd") -> DataFrame:
    """Stop or start a stack: resize its scaling groups and stop or start its databases.

    The stack's names are the servers of ``group`` at ``env_level``.
    """
    _check_mode(mode)
    names = (instances.where((F.col("instance_group") == group) & (F.col("env_level") == env_level))
             .select(F.col("instance_name").alias("name")).where(F.col("name").isNotNull()).distinct())
    groups = capacity_actions(scaling_groups, group, names, mode).select(
        F.lit("scaling_group").alias("resource_type"), F.col("group_name").alias("resource"), "region",
        F.lit("set_capacity").alias("action"), "new_capacity")
    dbs = db_power_actions(db_instances, names, mode).select(
        F.lit("database").alias("resource_type"), F.col("db_instance_id").alias("resource"), "region",
        "action", F.lit(None).cast("int").alias("new_capacity"))
    return groups.unionByName(dbs)


def db_status_summary(db_instances: DataFrame) -> DataFrame:
    return db_instances.groupBy("region", "status").agg(F.count(F.lit(1)).alias("n"))


def tag_filter(df: DataFrame, key: str, value: str, paired: bool = True) -> DataFrame:
    """Rows whose tags hold ``key`` and ``value``; in one entry unless ``paired`` is False."""
    cond = has_tag("tags", key, value) if paired else (has_key("tags", key) & has_value("tags", value))
    return df.where(cond)


def tag_value(df: DataFrame, key: str, id_col: str) -> DataFrame:
    return df.select(id_col, first_tag_value("tags", key).alias("tag_value"))


def tag_map_normalize(df: DataFrame, id_col: str) -> DataFrame:
    return df.select(id_col, tag_map("tags").alias("tag_map"))


INSTANCE_REQUIRED_TAGS = ("INSTANCE_GROUP", "ENV_LEVEL", "APP_OWNER")
VOLUME_TAG_CHOICES = ("SNAP_AUTOMATE", "AMI_AUTOMATE")


def latest_volume_rows(volumes: DataFrame) -> DataFrame:
    """One row per volume: its latest listing (ties: greatest state)."""
    cols = volumes.columns
    return (volumes.groupBy("volume_id")
            .agg(F.max_by(F.struct(*cols), F.struct("listed_at", "state")).alias("r"))
            .select("r.*"))


def tag_compliance(instances: DataFrame, volumes: DataFrame) -> DataFrame:
    """Servers and volumes missing a required backup tag, with the missing keys.

    Servers need all of INSTANCE_GROUP, ENV_LEVEL and APP_OWNER; volumes need
    either SNAP_AUTOMATE or AMI_AUTOMATE, reported as one requirement.
    """
    inst_missing = F.array_sort(F.filter(
        F.array(*[F.when(~has_filled_key("tags", k), F.lit(k)) for k in INSTANCE_REQUIRED_TAGS]),
        lambda x: x.isNotNull()))
    inst = (instances.select(F.lit("instance").alias("resource_type"), F.col("instance_id").alias("resource_id"),
                             inst_missing.alias("missing"))
            .where(F.size("missing") > 0)
            .dropDuplicates(["resource_id"]))
    vol_ok = has_filled_key("tags", VOLUME_TAG_CHOICES[0]) | has_filled_key("tags", VOLUME_TAG_CHOICES[1])
    vol = (latest_volume_rows(volumes.select("volume_id", "listed_at", "state", "tags"))
           .where(~vol_ok)
           .select(F.lit("volume").alias("resource_type"), F.col("volume_id").alias("resource_id"),
                   F.array(F.lit("|".join(VOLUME_TAG_CHOICES))).alias("missing")))
    return inst.unionByName(vol)


def instance_volumes(instances: DataFrame, volumes: DataFrame, tag_key: str = "SNAP_AUTOMATE") -> DataFrame:
    """Volumes whose ``tag_key`` tag (first entry) names a server, at their latest listing."""
    latest = latest_volume_rows(volumes.select("volume_id", "region", "state", "listed_at", "tags")).select(
        "volume_id", F.col("region").alias("volume_region"), "state",
        first_tag_value("tags", tag_key).alias("owner")).where(F.col("owner").isNotNull())
    inst = instances.where(F.col("instance_name").isNotNull()).select("instance_id", "instance_name")
    return inst.join(latest, latest.owner == inst.instance_name).select(
        "instance_id", "instance_name", "volume_id", "volume_region", "state")


IDENTITY_SCHEMA = T.StructType([
    T.StructField("accountId", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("imageId", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])


def identity_extract(instances: DataFrame) -> DataFrame:
    """Account id, region and image id from each server's JSON identity document.

    Documents that do not parse as a whole give nulls, rather than the
    fields that happen to precede the damage.
    """
    doc = F.from_json("identity_doc", IDENTITY_SCHEMA, {"mode": "PERMISSIVE",
                                                        "columnNameOfCorruptRecord": "_corrupt_record"})
    parsed = instances.select("instance_id", doc.alias("d"))
    ok = F.col("d").isNotNull() & F.col("d._corrupt_record").isNull()
    return parsed.select("instance_id",
                         F.when(ok, F.col("d.accountId")).alias("account_id"),
                         F.when(ok, F.col("d.region")).alias("doc_region"),
                         F.when(ok, F.col("d.imageId")).alias("doc_image_id"))
