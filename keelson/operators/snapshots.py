"""Snapshot inventory rules: what exists today, what to create, copy and purge.

Inputs are listings: ``instances`` (one row per server, with its backup
policy columns), ``snapshots`` (database and volume snapshots from both backup
regions, appended listing after listing) and ``volumes``. Outputs are tables
of actions; nothing outside Spark is changed.

Scale notes. Snapshot listings are the large, skewed input: one busy server
can own a large share of all rows. Every rule therefore reduces snapshots
before joining (current row per snapshot, distinct names, name filters), and
joins them to servers on equality keys only. Server tables are small and
adaptive execution broadcasts them once their runtime size is measured; when
they are not small, its skew-join handling splits the busy server's partition.
Prefix rules ("name starts with <server>-save-") become equi-joins on the
finite set of prefixes a name can have.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.fleet import (BACKUP_REGIONS, SAVE_MARKER, daily_name, is_ready,
                                     marker_prefixes, owner_before_last_marker,
                                     owner_of_dated_name, source_region, target_region)
from keelson.functions.tags import first_entries, first_tag_value
from keelson.functions.timefn import (as_date, days_between, utc_date, utc_midnight,
                                      whole_seconds, yyyymmdd)

KINDS = ("db", "volume")
DEFAULT_RETENTION_DAYS = 7

SNAPSHOT_STATE_COLUMNS = ["snapshot_id", "kind", "region", "instance_name", "volume_id", "name",
                          "snapshot_type", "state", "created_at", "listed_at"]


# ---------------------------------------------------------------- current rows

def current_rows(snapshots: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``snapshot_id``: its row with the greatest (listed_at, state).

    Re-listings and exact repeats collapse to the latest listing. ``columns``
    limits the columns carried through the shuffle.
    """
    cols = list(columns or snapshots.columns)
    for needed in ("snapshot_id", "listed_at", "state"):
        if needed not in cols:
            cols.append(needed)
    return (snapshots.groupBy("snapshot_id")
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("listed_at", "state")).alias("r"))
            .select(*[F.col("r")[c].alias(c) for c in cols]))


def snapshot_current_state(snapshots: DataFrame) -> DataFrame:
    return current_rows(snapshots, SNAPSHOT_STATE_COLUMNS)


# ---------------------------------------------------------------- servers

def named_instances(instances: DataFrame, as_of: dt.date, extra: list[str] | None = None) -> DataFrame:
    """Servers with a name, with today's snapshot name and their two backup regions."""
    cols = ["instance_id", "instance_name"] + [c for c in (extra or []) if c not in ("instance_id", "instance_name")]
    return (instances.where(F.col("instance_name").isNotNull())
            .select(*cols,
                    daily_name(F.col("instance_name"), as_of).alias("snapshot_name"),
                    source_region(F.col("region")).alias("source_region"),
                    target_region(F.col("region")).alias("target_region")))


def _with_kinds(df: DataFrame) -> DataFrame:
    return df.select("*", F.explode(F.array(*[F.lit(k) for k in KINDS])).alias("kind"))


# ---------------------------------------------------------------- existence

def snapshot_exists(instances: DataFrame, snapshots: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per server and kind: does today's named snapshot exist in the source region?

    Any listing row counts, in any state. Today's names are reduced to
    distinct (kind, region, name) triples before the join, so repeated
    listings and volumes sharing a name cannot multiply rows.
    """
    as_of = as_date(as_of)
    suffix = SAVE_MARKER + yyyymmdd(as_of)
    today = (snapshots.where(F.col("name").endswith(suffix) & F.col("kind").isin(*KINDS))
             .select(F.col("kind").alias("t_kind"), F.col("region").alias("t_region"),
                     F.col("name").alias("t_name"))
             .distinct())
    inst = _with_kinds(named_instances(instances, as_of))
    joined = inst.join(today, (inst.kind == today.t_kind) & (inst.source_region == today.t_region)
                       & (inst.snapshot_name == today.t_name), "left")
    return joined.select("instance_id", "instance_name", "kind", "snapshot_name", "source_region",
                         "target_region", F.col("t_name").isNotNull().alias("exists"))


def backup_status(exists: DataFrame) -> DataFrame:
    """Run status code per server: 2 for each kind whose snapshot already existed."""
    return (exists.groupBy("instance_id")
            .agg(F.sum(F.when(F.col("exists"), 2).otherwise(0)).cast("int").alias("status_code")))


# ---------------------------------------------------------------- creation

def automated_volumes(volumes: DataFrame, tag_key: str) -> DataFrame:
    """Distinct (volume, region, server) where the volume's ``tag_key`` tag names the server."""
    return (volumes.select("volume_id", "region", first_tag_value("tags", tag_key).alias("owner"))
            .where(F.col("owner").isNotNull())
            .distinct())


def backup_actions(instances: DataFrame, snapshots: DataFrame, volumes: DataFrame,
                   as_of: dt.date | str, exists: DataFrame | None = None) -> DataFrame:
    """Create or skip one database snapshot per server and one snapshot per tagged volume.

    A volume snapshot that already exists under today's name skips all of the
    server's volumes (they share one name); otherwise every distinct volume in
    the source region whose ``SNAP_AUTOMATE`` tag names the server is snapshotted.
    """
    ex = exists if exists is not None else snapshot_exists(instances, snapshots, as_of)
    tagged = automated_volumes(volumes, "SNAP_AUTOMATE").withColumnRenamed("region", "volume_region")
    # Only volume rows without a snapshot meet volumes, so one join plans all three kinds of action.
    wants_volumes = (ex["kind"] == "volume") & ~ex["exists"]
    planned = ex.join(tagged, wants_volumes & (tagged["owner"] == ex["instance_name"])
                      & (tagged["volume_region"] == ex["source_region"]), "left")
    return (planned.where(~wants_volumes | F.col("volume_id").isNotNull())
            .select("instance_id", "kind", "volume_id", F.when(F.col("exists"), "skip").otherwise("create").alias("action"),
                    "snapshot_name", "source_region"))


# ---------------------------------------------------------------- replication

def replication_actions(instances: DataFrame, snapshots: DataFrame, as_of: dt.date | str,
                        current: DataFrame | None = None) -> DataFrame:
    """Cross-region copies of today's source snapshots: copy when ready, else wait."""
    as_of = as_date(as_of)
    suffix = SAVE_MARKER + yyyymmdd(as_of)
    if current is None:
        # Only snapshots that carry today's name in some listing can matter: reduce these, not all history.
        named = snapshots.where(F.col("name").endswith(suffix)).select("snapshot_id")
        current = current_rows(snapshots.join(named, "snapshot_id", "left_semi"),
                               ["snapshot_id", "kind", "region", "name", "state", "listed_at"])
    cur = current
    todays = cur.where(F.col("name").endswith(suffix)).select(
        "snapshot_id", F.col("kind").alias("s_kind"), F.col("region").alias("s_region"),
        F.col("name").alias("s_name"), F.col("state").alias("s_state"))
    inst = named_instances(instances, as_of, ["db_key_id", "volume_key_id"])
    j = inst.join(todays, (todays.s_name == inst.snapshot_name) & (todays.s_region == inst.source_region))
    is_db = F.col("s_kind") == "db"
    is_vol = F.col("s_kind") == "volume"
    return j.select(
        "instance_id", "snapshot_id", F.col("s_kind").alias("kind"),
        F.when(is_ready(F.col("s_kind"), F.col("s_state")), "copy").otherwise("wait").alias("action"),
        "target_region",
        F.when(is_db, F.col("db_key_id")).when(is_vol, F.col("volume_key_id")).alias("key_id"),
        F.when(is_db, F.col("s_name")).alias("target_name"),
        F.when(is_vol, F.concat(F.lit("copy of "), F.col("s_name"), F.lit(" in "), F.col("source_region")))
        .alias("description"),
        F.when(is_vol, F.lit(True)).alias("encrypted"),
    )


# ---------------------------------------------------------------- purge

def _purge_candidates(instances: DataFrame, snapshots: DataFrame, as_of: dt.date,
                      instance_cols: list[str], current: DataFrame | None) -> DataFrame:
    """(server, current snapshot) pairs the purge rules apply to, before any date test.

    Database snapshots: the server's manual ones, whatever their name or
    state. Volume snapshots: those whose name starts with ``<server>-save-``.
    Only the two backup regions are considered.
    """
    cur = current if current is not None else current_rows(
        snapshots, ["snapshot_id", "kind", "region", "instance_name", "name", "snapshot_type",
                    "created_at", "listed_at", "state"])
    cur = cur.where(F.col("region").isin(*BACKUP_REGIONS))
    inst = named_instances(instances, as_of, instance_cols).select(
        "instance_id", F.col("instance_name").alias("i_name"), *instance_cols)
    # One pass over current snapshots: each row lists the server names it can
    # belong to (its instance for manual database snapshots, every name
    # prefix before '-save-' for volume snapshots), then one equi-join.
    owners = (F.when((F.col("kind") == "db") & (F.col("snapshot_type") == "manual"), F.array(F.col("instance_name")))
              .when(F.col("kind") == "volume", marker_prefixes(F.col("name")))
              .otherwise(F.array().cast("array<string>")))
    snaps = cur.select("snapshot_id", "kind", "region", "created_at", F.explode(owners).alias("owner"))
    return snaps.join(inst, snaps.owner == inst.i_name).select(
        "instance_id", "snapshot_id", "kind", "region", "created_at", *instance_cols)


def purge_actions(instances: DataFrame, snapshots: DataFrame, as_of: dt.date | str,
                  retention_days: int = DEFAULT_RETENTION_DAYS, gated: bool = True,
                  exists: DataFrame | None = None, current: DataFrame | None = None) -> DataFrame:
    """Expired snapshots to delete in both regions.

    A snapshot expires when its UTC creation date is before ``as_of`` minus
    ``retention_days``; one made on the cutoff day survives. With ``gated``
    (the daily run's behaviour) a kind is purged only for servers whose
    snapshot of that kind did not exist yet today.
    """
    as_of = as_date(as_of)
    cutoff = as_of - dt.timedelta(days=retention_days)
    out = _purge_candidates(instances, snapshots, as_of, [], current).where(
        utc_date(F.col("created_at")) < F.lit(cutoff))
    if gated:
        ex = exists if exists is not None else snapshot_exists(instances, snapshots, as_of)
        missing = ex.where(~F.col("exists")).select("instance_id", "kind")
        out = out.join(missing, ["instance_id", "kind"], "left_semi")
    return out.select("instance_id", "snapshot_id", "kind", "region", "created_at")


def purge_by_instance_retention(instances: DataFrame, snapshots: DataFrame, as_of: dt.date | str,
                                current: DataFrame | None = None) -> DataFrame:
    """Expired snapshots using each server's own ``retention_days``; servers without one are skipped."""
    as_of = as_date(as_of)
    cands = _purge_candidates(instances.where(F.col("retention_days").isNotNull()), snapshots, as_of,
                              ["retention_days"], current)
    cutoff = F.date_sub(F.lit(as_of), F.col("retention_days"))
    return (cands.where(utc_date(F.col("created_at")) < cutoff)
            .select("instance_id", "snapshot_id", "kind", "region", "created_at",
                    F.col("retention_days").cast("int")))


def retention_what_if(instances: DataFrame, snapshots: DataFrame, sizes: DataFrame, as_of: dt.date | str,
                      longest: int = 60) -> DataFrame:
    """What the ungated purge would delete and keep under each retention of 0 to ``longest`` days.

    One row per retention, region and kind with snapshots that the purge covers. A snapshot counts once,
    however many servers it fits; one without a known size adds nothing to the sums in GiB.
    """
    as_of = as_date(as_of)
    covered = _purge_candidates(instances, snapshots, as_of, [], None).dropDuplicates(["snapshot_id"])
    # Snapshots are counted by age first. Each retention then sums a few ages instead of all snapshots.
    age = F.least(F.greatest(F.datediff(F.lit(as_of), utc_date(F.col("created_at"))), F.lit(0)), F.lit(longest + 1))
    ages = (covered.join(sizes.select("snapshot_id", "size_gib"), "snapshot_id", "left")
            .groupBy("region", "kind", age.alias("age"))
            .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("size_gib"), F.lit(0)).alias("gib")))
    periods = ages.select("*", F.explode(F.sequence(F.lit(0), F.lit(longest))).alias("retention_days"))
    expired = F.col("age") > F.col("retention_days")

    def total(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("long")

    return periods.groupBy("retention_days", "region", "kind").agg(
        total("n", expired).alias("deleted"), total("n", ~expired).alias("kept"),
        total("gib", expired).alias("deleted_gib"), total("gib", ~expired).alias("kept_gib"))


def expired_snapshot_summary(purge: DataFrame) -> DataFrame:
    """Per server and region: how many snapshots a purge deletes, and the oldest."""
    return purge.groupBy("instance_id", "region").agg(
        F.count(F.lit(1)).alias("n"), F.min("created_at").alias("oldest"))


# ---------------------------------------------------------------- reporting

def run_report(exists: DataFrame, actions: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The text a daily run reports per server: header, one line per kind, created volumes."""
    as_of = as_date(as_of)
    name = F.col("snapshot_name")
    header = F.concat(F.lit("RDS and EBS manual snapshots via Lambda: "), name,
                      F.lit(f": {as_of.isoformat()} 00:00:00"))
    flags = exists.groupBy("instance_id", "snapshot_name").pivot("kind", list(KINDS)).agg(F.first("exists"))
    vols = (actions.where((F.col("kind") == "volume") & (F.col("action") == "create")
                          & F.col("volume_id").isNotNull())
            .groupBy("instance_id").agg(F.array_sort(F.collect_list("volume_id")).alias("vols")))
    j = flags.join(vols, "instance_id", "left")
    rds = F.when(F.col("db"), F.concat(F.lit("RDS snap "), name, F.lit(" already exists"))) \
        .otherwise(F.concat(F.lit("create RDS snap "), name))
    ebs = F.when(F.col("volume"), F.concat(F.lit("EBS snap "), name, F.lit(" already exists"))) \
        .otherwise(F.concat(F.lit("create EBS snap "), name))
    vol_lines = F.when(~F.col("volume"), F.transform(F.coalesce(F.col("vols"), F.array().cast("array<string>")),
                                                     lambda v: F.concat(F.lit("EC2 volume ID is "), v))) \
        .otherwise(F.array().cast("array<string>"))
    lines = F.concat(F.array(header, rds, ebs), vol_lines)
    return j.select("instance_id", F.array_join(lines, "\n").alias("report"))


# ---------------------------------------------------------------- coverage

def backup_coverage(instances: DataFrame, snapshots: DataFrame, as_of: dt.date | str, days: int = 3,
                    current: DataFrame | None = None) -> DataFrame:
    """Servers and kinds with no ready dated snapshot in the last ``days`` days."""
    as_of = as_date(as_of)
    cur = current if current is not None else current_rows(
        snapshots, ["snapshot_id", "kind", "region", "name", "state", "created_at", "listed_at"])
    ready = (cur.where(is_ready(F.col("kind"), F.col("state")) & F.col("region").isin(*BACKUP_REGIONS))
             .select(F.col("kind").alias("r_kind"), owner_of_dated_name(F.col("name")).alias("owner"), "created_at")
             .where(F.col("owner").isNotNull())
             .groupBy("owner", "r_kind").agg(F.max("created_at").alias("last_ready")))
    inst = _with_kinds(named_instances(instances, as_of))
    j = inst.join(ready, (ready.owner == inst.instance_name) & (ready.r_kind == inst.kind), "left")
    cutoff = as_of - dt.timedelta(days=days)
    return (j.where(F.col("last_ready").isNull() | (utc_date(F.col("last_ready")) < F.lit(cutoff)))
            .select("instance_id", "kind", "last_ready"))


def backup_coverage_by_group(instances: DataFrame, exists: DataFrame) -> DataFrame:
    """Share of named servers per (group, environment) whose today's snapshots exist for both kinds."""
    both = exists.groupBy("instance_id").agg(F.min(F.col("exists").cast("int")).alias("both"))
    inst = instances.where(F.col("instance_name").isNotNull()).select("instance_id", "instance_group", "env_level")
    j = inst.join(both, "instance_id", "left")
    return (j.groupBy("instance_group", "env_level")
            .agg(F.count(F.lit(1)).alias("instances"),
                 F.sum(F.coalesce(F.col("both"), F.lit(0))).cast("long").alias("covered"))
            .select("instance_group", "env_level", "instances", "covered",
                    (F.col("covered") / F.col("instances")).cast("double").alias("share")))


def backup_gap_days(instances: DataFrame, snapshots: DataFrame, start: dt.date | str, end: dt.date | str,
                    current: DataFrame | None = None) -> DataFrame:
    """(server, kind, day) in [start, end] with no current snapshot named for that day.

    The calendar of each server is generated per row (no join), and the days
    present are one distinct set of (server, kind, day text) from the names.
    """
    start, end = as_date(start), as_date(end)
    cur = current if current is not None else current_rows(snapshots, ["snapshot_id", "kind", "name", "listed_at", "state"])
    present = (cur.select(F.col("kind").alias("p_kind"),
                          owner_of_dated_name(F.col("name")).alias("owner"),
                          F.regexp_extract(F.col("name"), r"([0-9]{8})\z", 1).alias("day_text"))
               .where(F.col("owner").isNotNull())
               .distinct())
    inst = _with_kinds(instances.where(F.col("instance_name").isNotNull()).select("instance_id", "instance_name"))
    grid = inst.select("instance_id", "instance_name", "kind",
                       F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("day"))
    grid = grid.withColumn("day_text", F.date_format("day", "yyyyMMdd"))
    missing = grid.join(present, (present.owner == grid.instance_name) & (present.p_kind == grid.kind)
                        & (present.day_text == grid.day_text), "left_anti")
    return missing.select("instance_id", "kind", "day")


# ---------------------------------------------------------------- copies

def copy_gaps(instances: DataFrame, snapshots: DataFrame, as_of: dt.date | str,
              current: DataFrame | None = None) -> DataFrame:
    """Ready source snapshots of the day with no copy of the same kind in the target region."""
    as_of = as_date(as_of)
    cur = current if current is not None else current_rows(
        snapshots, ["snapshot_id", "kind", "region", "name", "state", "source_snapshot_id", "listed_at"])
    # Sources and copies meet under the id of the source, so that current rows are read once.
    todays = is_ready(F.col("kind"), F.col("state")) & F.col("name").endswith(SAVE_MARKER + yyyymmdd(as_of))
    nothing = F.lit(None).cast("string")
    source = F.struct(F.when(todays, F.col("snapshot_id")).alias("id"), F.col("name").alias("name"),
                      F.col("region").alias("region"), nothing.alias("copied_to"))
    copy = F.struct(F.col("source_snapshot_id").alias("id"), nothing.alias("name"), nothing.alias("region"),
                    F.col("region").alias("copied_to"))
    ends = cur.select("kind", F.inline(F.filter(F.array(source, copy), lambda end: end["id"].isNotNull())))
    sources = (ends.groupBy(F.col("id").alias("snapshot_id"), "kind")
               .agg(F.max("name").alias("name"), F.max("region").alias("region"), F.collect_set("copied_to").alias("copied_to"))
               .where(F.col("name").isNotNull()))
    inst = named_instances(instances, as_of)
    return (inst.join(sources, (sources["name"] == inst["snapshot_name"]) & (sources["region"] == inst["source_region"]))
            .where(~F.array_contains("copied_to", F.col("target_region")))
            .select("instance_id", "snapshot_id", "kind"))


def copy_lag(snapshots: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Seconds from a source snapshot's creation to its copy's creation."""
    cur = current if current is not None else current_rows(
        snapshots, ["snapshot_id", "source_snapshot_id", "created_at", "listed_at", "state"])
    copies = cur.where(F.col("source_snapshot_id").isNotNull()).select(
        "snapshot_id", "source_snapshot_id", F.col("created_at").alias("copy_created"))
    sources = cur.select(F.col("snapshot_id").alias("s_id"), F.col("created_at").alias("source_created"))
    j = copies.join(sources, copies.source_snapshot_id == sources.s_id)
    return j.select("snapshot_id", "source_snapshot_id",
                    whole_seconds(F.col("source_created"), F.col("copy_created")).alias("lag_seconds"))


# ---------------------------------------------------------------- listings

def snapshot_listing_both_regions(instances: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every database snapshot row of a server in its source or target region, with its side."""
    inst = (instances.where(F.col("instance_name").isNotNull())
            .select("instance_id", F.col("instance_name").alias("i_name"),
                    source_region(F.col("region")).alias("src"), target_region(F.col("region")).alias("tgt")))
    db = snapshots.where(F.col("kind") == "db").select("snapshot_id", "region", "instance_name")
    j = db.join(inst, db.instance_name == inst.i_name)
    side = F.when(F.col("region") == F.col("src"), "source").when(F.col("region") == F.col("tgt"), "target")
    return j.select("instance_id", "snapshot_id", "region", side.alias("side")).where(F.col("side").isNotNull())


def manual_db_snapshots(snapshots: DataFrame, instance_name: str) -> DataFrame:
    return (snapshots.where((F.col("kind") == "db") & (F.col("instance_name") == instance_name)
                            & (F.col("snapshot_type") == "manual"))
            .select("snapshot_id", "region", "name", "state", "created_at"))


def name_prefix_filter(snapshots: DataFrame, instance_name: str) -> DataFrame:
    """Snapshots whose name starts with ``<instance_name>-save-``, matched literally."""
    return (snapshots.where(F.col("name").startswith(instance_name + SAVE_MARKER))
            .select("snapshot_id", "kind", "region", "name", "created_at"))


def retention_filter(snapshots: DataFrame, as_of: dt.date | str, days: int = DEFAULT_RETENTION_DAYS) -> DataFrame:
    """Snapshots whose UTC creation date is strictly before ``as_of - days``."""
    cutoff = as_date(as_of) - dt.timedelta(days=days)
    return (snapshots.where(F.col("created_at") < utc_midnight(cutoff))
            .select("snapshot_id", "name", "created_at"))


def late_listings(snapshots: DataFrame, delay: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Distinct listings that arrived more than ``delay`` after the snapshot was made."""
    delay_us = int(delay.total_seconds() * 1_000_000)
    late = snapshots.where((F.unix_micros("listed_at") - F.unix_micros("created_at")) > F.lit(delay_us))
    return (late.select("snapshot_id", "created_at", "listed_at")
            .dropDuplicates(["snapshot_id", "listed_at"])
            .select("snapshot_id", "created_at", "listed_at",
                    whole_seconds(F.col("created_at"), F.col("listed_at")).alias("delay_seconds")))


def snapshot_daily_counts(current: DataFrame) -> DataFrame:
    """Per (UTC day, region, kind): current snapshots and distinct servers covered."""
    owner = F.when(F.col("kind") == "db", F.col("instance_name")) \
        .when(F.col("kind") == "volume", owner_before_last_marker(F.col("name")))
    return (current.select(utc_date(F.col("created_at")).alias("day"), "region", "kind", owner.alias("owner"))
            .groupBy("day", "region", "kind")
            .agg(F.count(F.lit(1)).alias("snapshots"), F.countDistinct("owner").alias("instances")))


def snapshot_owner(kind: Column, instance_name: Column, name: Column) -> Column:
    """The server a snapshot belongs to: its instance for databases, its name prefix for volumes."""
    return F.when(kind == "db", instance_name).when(kind == "volume", owner_before_last_marker(name))


def snapshot_age_quantiles(current: DataFrame, as_of: dt.date | str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of snapshot age in days per (region, kind)."""
    age = days_between(F.col("created_at"), utc_midnight(as_date(as_of)))
    return (current.select("region", "kind", age.alias("age_days"))
            .groupBy("region", "kind").agg(F.percentile_approx("age_days", [0.25, 0.5, 0.75], accuracy).alias("q"))
            .select("region", "kind", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


def orphan_snapshots(current: DataFrame, db_instances: DataFrame, volumes: DataFrame) -> DataFrame:
    """Current snapshots whose database or source volume is not in the inventory.

    Both inventories become one distinct (kind, key) table, so the snapshots
    are anti-joined once.
    """
    known = (db_instances.select(F.lit("db").alias("k_kind"), F.col("db_instance_id").alias("k"))
             .unionByName(volumes.select(F.lit("volume").alias("k_kind"), F.col("volume_id").alias("k")))
             .distinct())
    key = F.when(F.col("kind") == "db", F.col("instance_name")).when(F.col("kind") == "volume", F.col("volume_id"))
    snaps = (current.where((F.col("kind") == "db") | ((F.col("kind") == "volume") & F.col("volume_id").isNotNull()))
             .select("snapshot_id", "kind", "region", key.alias("key")))
    orphans = snaps.join(known, (known.k_kind == snaps.kind) & (known.k == snaps.key), "left_anti")
    return orphans.select("snapshot_id", "kind", "region",
                          F.when(F.col("kind") == "db", "no_database").otherwise("no_volume").alias("reason"))


# ---------------------------------------------------------------- storage and recovery

def storage_by_server(snapshots: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per (server, kind): current ready snapshots, their known size in GiB, and how many have no known size."""
    cur = current_rows(snapshots, ["snapshot_id", "kind", "instance_name", "name", "state", "listed_at"])
    server = F.when(F.col("kind") == "db", F.col("instance_name")).otherwise(owner_of_dated_name(F.col("name")))
    ready = cur.where(is_ready(F.col("kind"), F.col("state"))).select("snapshot_id", "kind", server.alias("server"))
    return (ready.join(sizes.select("snapshot_id", "size_gib"), "snapshot_id", "left").groupBy("server", "kind")
            .agg(F.count(F.lit(1)).alias("snapshots"), F.sum("size_gib").cast("long").alias("total_gib"),
                 F.count_if(F.col("size_gib").isNull()).alias("unsized")))


def recovery_plan(instances: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per server and backup region: the newest day with a ready database and volume snapshot, and which to restore.

    Of several snapshots of a database or volume on a day the newest is taken; volume snapshots that name
    no volume are all taken. Snapshots are reduced to one row per (name, region) before servers are joined.
    """
    cur = current_rows(snapshots, ["snapshot_id", "kind", "region", "name", "volume_id", "state", "created_at", "listed_at"])
    day = F.try_to_timestamp(F.right(F.col("name"), F.lit(8)), F.lit("yyyyMMdd")).cast("date")
    is_volume = F.col("kind") == "volume"
    ready = cur.where(is_ready(F.col("kind"), F.col("state")) & F.col("region").isin(*BACKUP_REGIONS)).select(
        owner_of_dated_name(F.col("name")).alias("owner"), "region", "name", "kind", "snapshot_id", "created_at",
        F.when(is_volume, F.col("volume_id")).alias("volume"),
        F.when(is_volume & F.col("volume_id").isNull(), F.col("snapshot_id")).alias("alone")).where("owner is not null")
    newest = ready.groupBy("owner", "region", "name", "kind", "volume", "alone").agg(
        F.max_by("snapshot_id", F.struct("created_at", "snapshot_id")).alias("chosen"))
    days = newest.groupBy("owner", "region", "name").agg(
        F.max(F.when(~is_volume, F.col("chosen"))).alias("db_snapshot_id"),
        F.array_sort(F.collect_list(F.when(is_volume, F.col("chosen")))).alias("volume_snapshot_ids")).withColumn("recovery_day", day)
    complete = days.where(F.col("recovery_day").isNotNull() & F.col("db_snapshot_id").isNotNull()
                          & (F.size("volume_snapshot_ids") > 0))
    plans = complete.groupBy(F.col("owner").alias("instance_name"), "region").agg(
        F.max_by(F.struct("recovery_day", "db_snapshot_id", "volume_snapshot_ids"), "recovery_day").alias("p"))
    servers = instances.where(F.col("instance_name").isNotNull()).select(
        "instance_id", "instance_name", F.explode(F.array(*map(F.lit, BACKUP_REGIONS))).alias("region"))
    return servers.join(plans, ["instance_name", "region"], "left").select(
        "instance_id", "region", "p.recovery_day", "p.db_snapshot_id",
        F.coalesce("p.volume_snapshot_ids", F.array().cast("array<string>")).alias("volume_snapshot_ids"))


# ---------------------------------------------------------------- tagging

BACKUP_TAG_KEYS = ("INSTANCE_GROUP", "ENV_LEVEL", "APP_OWNER", "Name")


def apply_tags(instances: DataFrame, snapshots: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Backup tags for dated volume snapshots: old tags minus the backup keys, plus the new values.

    The owning server is read from the name (``<server>-save-<yyyyMMdd>``);
    where several servers share a name, the lowest ``instance_id`` supplies the values.
    """
    cur = current if current is not None else current_rows(
        snapshots, ["snapshot_id", "kind", "name", "tags", "listed_at", "state"])
    vol = cur.where(F.col("kind") == "volume").select(
        "snapshot_id", "name", "tags", owner_of_dated_name(F.col("name")).alias("owner")).where(
        F.col("owner").isNotNull())
    policy = (instances.where(F.col("instance_name").isNotNull())
              .groupBy(F.col("instance_name").alias("p_name"))
              .agg(F.min_by(F.struct("instance_group", "env_level", "app_owner"), F.col("instance_id")).alias("p")))
    j = vol.join(policy, vol.owner == policy.p_name)
    keep = F.filter(first_entries(F.col("tags")),
                    lambda e: ~e["Key"].isin(*BACKUP_TAG_KEYS))
    new = F.array(
        F.struct(F.lit("INSTANCE_GROUP").alias("Key"), F.col("p.instance_group").alias("Value")),
        F.struct(F.lit("ENV_LEVEL").alias("Key"), F.col("p.env_level").alias("Value")),
        F.struct(F.lit("APP_OWNER").alias("Key"), F.col("p.app_owner").alias("Value")),
        F.struct(F.lit("Name").alias("Key"), F.col("name").alias("Value")),
    )
    merged = F.concat(F.coalesce(keep, F.array().cast("array<struct<Key:string,Value:string>>")), new)
    return j.select("snapshot_id", F.map_from_entries(merged).alias("tags"))
