"""Fleet jobs: stop/start actions, tag rules and inventory summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators import fleet as FL
from keelson.operators import polling as P
from keelson.plans import BUSIEST_SERVER, STACK_GROUP
from keelson.sources.json_documents import parse_objects
from keelson.sources.manifest import ACCOUNT
from keelson.sources.nested import flatten_nested as _flatten_nested
from keelson.sources.tables import Tables

PRODUCTION_MARK = "-prd-"


def capacity_actions(spark: SparkSession, folder: str, mode: str = "stop") -> DataFrame:
    """Scaling groups of the stack group whose Name is a production server: capacity 0 (stop)."""
    sg = Tables(spark, folder).scaling_groups
    return FL.capacity_actions(sg, STACK_GROUP, names=None, mode=mode,
                               name_filter=F.col("name").contains(PRODUCTION_MARK)).select(
        "group_name", "old_capacity", "new_capacity")


def db_power_actions(spark: SparkSession, folder: str, mode: str = "stop") -> DataFrame:
    dbs = Tables(spark, folder).db_instances
    return FL.db_power_actions(dbs, names=None, mode=mode,
                               name_filter=F.col("db_instance_id").contains(PRODUCTION_MARK)).select(
        "db_resource_id", "db_instance_id", "status", "action")


def name_list_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Databases named in the stack group's comma-joined server list."""
    t = Tables(spark, folder)
    names = FL.names_from_column(t.instances.where(F.col("instance_group") == STACK_GROUP), "instance_name")
    return FL.name_list_filter(t.db_instances, names)


def stack_power_change(spark: SparkSession, folder: str, mode: str = "stop") -> DataFrame:
    t = Tables(spark, folder)
    return FL.stack_power_change(t.instances, t.scaling_groups, t.db_instances, STACK_GROUP, mode)


def db_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return FL.db_status_summary(Tables(spark, folder).db_instances)


def tag_filter(spark: SparkSession, folder: str) -> DataFrame:
    v = Tables(spark, folder).volumes
    return FL.tag_filter(v, "SNAP_AUTOMATE", BUSIEST_SERVER, paired=True).select(
        "volume_id", "region", "state", "listed_at")


def tag_filter_unpaired(spark: SparkSession, folder: str) -> DataFrame:
    v = Tables(spark, folder).volumes
    return FL.tag_filter(v, "SNAP_AUTOMATE", BUSIEST_SERVER, paired=False).select(
        "volume_id", "region", "state", "listed_at")


def tag_value(spark: SparkSession, folder: str) -> DataFrame:
    return FL.tag_value(Tables(spark, folder).scaling_groups, "INSTANCE_GROUP", "group_name")


def tag_map_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return FL.tag_map_normalize(Tables(spark, folder).volumes, "volume_id")


def tag_compliance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return FL.tag_compliance(t.instances, t.volumes)


def instance_volumes(spark: SparkSession, folder: str, tag_key: str = "SNAP_AUTOMATE") -> DataFrame:
    t = Tables(spark, folder)
    return FL.instance_volumes(t.instances, t.volumes, tag_key)


def identity_extract(spark: SparkSession, folder: str) -> DataFrame:
    return FL.identity_extract(Tables(spark, folder).instances)


def resource_readiness(spark: SparkSession, folder: str) -> DataFrame:
    return P.resource_readiness(Tables(spark, folder).status_log)


def resource_wait_times(spark: SparkSession, folder: str) -> DataFrame:
    return P.resource_wait_times(Tables(spark, folder).status_log)


def wait_history(spark: SparkSession, folder: str) -> DataFrame:
    return P.wait_history(Tables(spark, folder).status_log)


def flatten_nested(spark: SparkSession, folder: str) -> DataFrame:
    """All resource tags and all images that manifests name, as one searchable table of (source, id, positions, name, value)."""
    t = Tables(spark, folder)
    manifests = parse_objects(t.manifest_docs, "body", T.StructType([T.StructField("Accounts", T.ArrayType(ACCOUNT))]), "manifest")
    tags = {"name": "Key", "value": "Value"}
    parts = [("instances", t.instances, "tags[]", tags), ("volumes", t.volumes, "tags[]", tags), ("scaling_groups", t.scaling_groups, "tags[]", tags),
             ("snapshots", t.snapshots, "tags[]", tags),
             ("manifest_docs", manifests, "manifest.Accounts[].Regions[]", {"name": "RegionName", "value": "LatestAmiId"})]
    flat = [_flatten_nested(df, path, fields, {"source": F.lit(name), "id": F.col(df.columns[0]).cast("string")})
            for name, df, path, fields in parts]
    return reduce(DataFrame.unionByName, flat)
