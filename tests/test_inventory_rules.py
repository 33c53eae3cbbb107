"""Backup, fleet and image rules on small inventories built here, with awkward rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keelson.functions.fleet import marker_prefixes
from keelson.functions.tags import first_tag_value, tag_map
from keelson.operators import fleet as FL
from keelson.operators import images as I
from keelson.operators import snapshots as S
from keelson.operators.lineage import copy_chain_origin
from keelson.operators.polling import resource_readiness

UTC = dt.timezone.utc
AS_OF = dt.date(2026, 12, 31)
TAGS = "array<struct<Key:string,Value:string>>"
INSTANCE_SCHEMA = (f"instance_id string, instance_name string, instance_group string, env_level string, "
                   f"app_owner string, region string, retention_days int, db_key_id string, volume_key_id string, "
                   f"account_number string, current_image_id string, tags {TAGS}")
SNAP_SCHEMA = (f"snapshot_id string, kind string, region string, instance_name string, volume_id string, "
               f"name string, snapshot_type string, state string, created_at timestamp, "
               f"source_snapshot_id string, tags {TAGS}, listed_at timestamp")


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def inst(spark, rows):
    return spark.createDataFrame(rows, INSTANCE_SCHEMA)


def snaps(spark, rows):
    return spark.createDataFrame(rows, SNAP_SCHEMA)


def server(i, name, region="us-east-1", retention=7):
    return (i, name, "LEDGER", "prd", "team", region, retention, "kdb", "kvol", "000000000001", "img-1", [])


def snap(sid, kind, region, name, created, listed=None, instance=None, stype="manual", state="available",
         source=None, tags=None):
    return (sid, kind, region, instance, None, name, stype, state, created, source, tags or [],
            listed or created)


def test_marker_prefixes_cover_every_occurrence(spark):
    df = spark.createDataFrame([("a-save-b-save-20261201",), ("plain",), (None,), ("x_y-save-",)], "name string")
    got = [r[0] for r in df.select(marker_prefixes(F.col("name"))).collect()]
    assert got == [["a", "a-save-b"], [], [], ["x_y"]]


def test_exists_ignores_state_and_repeats_and_checks_source_region(spark):
    i = inst(spark, [server("i1", "srv"), server("i2", "west", "us-west-2"), server("i3", "far", "ap-south-2"),
                     server("i4", None)])
    s = snaps(spark, [
        snap("s1", "db", "us-east-1", "srv-save-20261231", ts(2026, 12, 31), instance="srv", state="creating"),
        snap("s1", "db", "us-east-1", "srv-save-20261231", ts(2026, 12, 31), instance="srv", state="creating"),
        snap("s2", "volume", "us-east-1", "west-save-20261231", ts(2026, 12, 31)),
        snap("s3", "volume", "us-east-1", "far-save-20261231", ts(2026, 12, 31)),
    ])
    got = {(r.instance_id, r.kind): r.exists for r in S.snapshot_exists(i, s, AS_OF).collect()}
    assert got == {("i1", "db"): True, ("i1", "volume"): False, ("i2", "db"): False, ("i2", "volume"): False,
                   ("i3", "db"): False, ("i3", "volume"): True}
    codes = {r.instance_id: r.status_code for r in S.backup_status(S.snapshot_exists(i, s, AS_OF)).collect()}
    assert codes == {"i1": 2, "i2": 0, "i3": 2}


def test_purge_prefix_is_literal_and_cutoff_day_survives(spark):
    i = inst(spark, [server("i1", "a_b"), server("i2", "a-save-b")])
    s = snaps(spark, [
        snap("v1", "volume", "us-east-1", "a_b-save-20261201", ts(2026, 12, 1)),
        snap("v2", "volume", "us-west-2", "axb-save-20261201", ts(2026, 12, 1)),      # '_' is not a wildcard
        snap("v3", "volume", "us-east-1", "a_b-save-20261224", ts(2026, 12, 24)),     # midnight on the cutoff day
        snap("v4", "volume", "us-east-1", "a_b-save-20261223", ts(2026, 12, 23, 23, 59, 59)),
        snap("v5", "volume", "us-east-1", "a-save-b-save-20261201", ts(2026, 12, 1)),  # belongs to i2 only
        snap("v6", "volume", "eu-west-1", "a_b-save-20261201", ts(2026, 12, 1)),      # not a backup region
        snap("d1", "db", "us-west-2", "anything", ts(2026, 11, 1), instance="a_b"),   # manual db, any name
        snap("d2", "db", "us-west-2", "rds:auto", ts(2026, 11, 1), instance="a_b", stype="automated"),
    ])
    got = sorted((r.instance_id, r.snapshot_id) for r in S.purge_actions(i, s, AS_OF, gated=False).collect())
    assert got == [("i1", "d1"), ("i1", "v1"), ("i1", "v4"), ("i2", "v5")]
    gated = S.purge_actions(i, s, AS_OF, gated=True).collect()
    assert sorted(r.snapshot_id for r in gated) == ["d1", "v1", "v4", "v5"]


def test_purge_gate_skips_kinds_that_exist_today(spark):
    i = inst(spark, [server("i1", "srv")])
    s = snaps(spark, [
        snap("t", "db", "us-east-1", "srv-save-20261231", ts(2026, 12, 31), instance="srv"),
        snap("old", "db", "us-east-1", "srv-save-20261101", ts(2026, 11, 1), instance="srv"),
        snap("vold", "volume", "us-east-1", "srv-save-20261101", ts(2026, 11, 1)),
    ])
    assert sorted(r.snapshot_id for r in S.purge_actions(i, s, AS_OF, gated=True).collect()) == ["vold"]
    ungated = {r.snapshot_id for r in S.purge_actions(i, s, AS_OF, gated=False).collect()}
    assert ungated >= {"old", "vold"}


def test_backup_actions_skip_once_snapshots_exist(spark):
    i = inst(spark, [server("i1", "srv")])
    vols = spark.createDataFrame([
        ("vol-1", "us-east-1", [("SNAP_AUTOMATE", "srv")], ts(2026, 12, 30)),
        ("vol-1", "us-east-1", [("SNAP_AUTOMATE", "srv")], ts(2026, 12, 30)),
        ("vol-2", "us-east-1", [("SNAP_AUTOMATE", "srv "), ("SNAP_AUTOMATE", "srv")], ts(2026, 12, 30)),
        ("vol-3", "us-west-2", [("SNAP_AUTOMATE", "srv")], ts(2026, 12, 30)),
        ("vol-4", "us-east-1", [("SNAP_AUTOMATE", "other"), ("Name", "srv")], ts(2026, 12, 30)),
    ], f"volume_id string, region string, tags {TAGS}, listed_at timestamp")
    empty = snaps(spark, [])
    first = S.backup_actions(i, empty, vols, AS_OF).collect()
    assert sorted((r.kind, r.volume_id, r.action) for r in first) == [("db", None, "create"),
                                                                       ("volume", "vol-1", "create")]
    done = snaps(spark, [snap("a", "db", "us-east-1", "srv-save-20261231", ts(2026, 12, 31), instance="srv"),
                         snap("b", "volume", "us-east-1", "srv-save-20261231", ts(2026, 12, 31))])
    again = S.backup_actions(i, done, vols, AS_OF).collect()
    assert sorted((r.kind, r.action) for r in again) == [("db", "skip"), ("volume", "skip")]


def test_replication_and_report(spark):
    i = inst(spark, [server("i1", "srv", "us-west-2")])
    s = snaps(spark, [
        snap("a", "db", "us-west-2", "srv-save-20261231", ts(2026, 12, 31, 1), instance="srv", state="creating"),
        snap("a", "db", "us-west-2", "srv-save-20261231", ts(2026, 12, 31, 1), listed=ts(2026, 12, 31, 2),
             instance="srv", state="available"),
        snap("b", "volume", "us-west-2", "srv-save-20261231", ts(2026, 12, 31, 1), state="pending"),
    ])
    rows = {r.snapshot_id: r for r in S.replication_actions(i, s, AS_OF).collect()}
    assert rows["a"].action == "copy" and rows["a"].target_region == "us-east-1" and rows["a"].key_id == "kdb"
    assert rows["a"].target_name == "srv-save-20261231" and rows["a"].encrypted is None
    assert rows["b"].action == "wait" and rows["b"].description == "copy of srv-save-20261231 in us-west-2"
    assert rows["b"].encrypted is True and rows["b"].target_name is None


def test_copy_chain_origin_walks_chains_and_nulls_cycles(spark):
    s = spark.createDataFrame([("a", None), ("b", "a"), ("c", "b"), ("d", "c"), ("e", "missing"),
                               ("x", "y"), ("y", "x"), ("z", "x"), ("self", "self")],
                              "snapshot_id string, source_snapshot_id string")
    got = {r.snapshot_id: (r.origin_id, r.hops) for r in copy_chain_origin(s).collect()}
    assert got == {"a": ("a", 0), "b": ("a", 1), "c": ("a", 2), "d": ("a", 3), "e": ("e", 0),
                   "x": (None, None), "y": (None, None), "z": (None, None), "self": (None, None)}


def test_tag_helpers_keep_first_entry_per_key(spark):
    df = spark.createDataFrame([
        ([("Name", "a"), ("Name", "b"), ("name", "c"), (None, "d")],), ([],), (None,)], f"tags {TAGS}")
    rows = df.select(tag_map("tags").alias("m"), first_tag_value("tags", "Name").alias("v")).collect()
    assert rows[0].m == {"Name": "a", "name": "c"} and rows[0].v == "a"
    assert rows[1].m == {} and rows[1].v is None
    assert rows[2].m is None and rows[2].v is None


def test_power_actions_and_name_lists(spark):
    dbs = spark.createDataFrame([("r1", "app-prd-db", "us-east-1", "available"),
                                 ("r2", "app-prd-db2", "us-east-1", "stopped"),
                                 ("r3", "other", "us-east-1", "available")],
                                "db_resource_id string, db_instance_id string, region string, status string")
    stop = {r.db_resource_id: r.action for r in FL.db_power_actions(dbs, "app-prd-db, app-prd-db2,app-prd-db2").collect()}
    assert stop == {"r1": "stop", "r2": "ignore"}  # ' app-prd-db2' is not trimmed; the bare entry still matches
    start = {r.db_resource_id: r.action for r in FL.db_power_actions(dbs, ["app-prd-db2"], "start").collect()}
    assert start == {"r2": "start"}
    assert FL.name_list_filter(dbs, ",,").count() == 0
    with pytest.raises(ValueError):
        FL.db_power_actions(dbs, "x", "reboot")


def test_readiness_uses_latest_poll_and_kind_rules(spark):
    log = spark.createDataFrame([
        ("r1", "volume", ts(2026, 1, 1, 0), 1, " Available ", ts(2026, 1, 1, 0)),
        ("r1", "volume", ts(2026, 1, 1, 0), 0, "in-use", ts(2026, 1, 3, 0)),
        ("r2", "volume_snapshot", ts(2026, 1, 1), 5, "available", ts(2026, 1, 1)),
        ("r3", "db_snapshot", ts(2026, 1, 1), 1, None, ts(2026, 1, 1)),
    ], "resource_id string, kind string, ts timestamp, seq long, state string, received_at timestamp")
    got = {r.resource_id: (r.latest_state, r.ready) for r in resource_readiness(log).collect()}
    assert got == {"r1": (" Available ", True), "r2": ("available", False), "r3": (None, False)}


def test_latest_image_lookup_last_entry_wins_and_bad_documents_are_skipped(spark):
    good_old = '{"Accounts":[{"AccountNumber":"001","AccountName":"old","Regions":[{"RegionName":"r","LatestAmiId":"img-old"}]}]}'
    good_new = ('{"Accounts":[{"AccountNumber":"001","AccountName":"first","Regions":'
                '[{"RegionName":"r","LatestAmiId":"img-a"},{"RegionName":"r","LatestAmiId":"img-b"}]},'
                '{"AccountNumber":"001","AccountName":"second"},'
                '{"AccountNumber":" 002","AccountName":"pad","Regions":[{"RegionName":"r","LatestAmiId":"img-p"}]}]}')
    docs = spark.createDataFrame([(1, ts(2026, 1, 1), good_old), (2, ts(2026, 2, 1), good_new),
                                  (3, ts(2026, 3, 1), '{"Accounts":[{"AccountNumber":'), (4, ts(2026, 4, 1), None)],
                                 "doc_id long, fetched_at timestamp, body string")
    i = spark.createDataFrame([("i1", "001", "r", "img-a", []), ("i2", "002", "r", "img-x", [])],
                              f"instance_id string, account_number string, region string, current_image_id string, tags {TAGS}")
    got = {r.instance_id: (r.account_name, r.latest_image_id) for r in I.latest_image_lookup(i, docs).collect()}
    assert got == {"i1": ("second", "img-b"), "i2": (None, None)}
    drift = I.image_drift(I.latest_image_lookup(i, docs)).collect()
    assert [(r.instance_id, r.latest_image_id) for r in drift] == [("i1", "img-b")]


def test_daily_run_plans_each_action_once(spark, sf0001, scratch_dir):
    from keelson.operators.ledger import ActionLedger
    from keelson.plans import AS_OF, backups

    first = backups.daily_snapshot_run(spark, sf0001, out=scratch_dir).collect()
    sums = [sum(r[c] for r in first) for c in ("n_create", "n_copy", "n_purge")]
    rules = [backups.backup_actions(spark, sf0001).where("action = 'create'"),
             backups.replication_actions(spark, sf0001).where("action = 'copy'"), backups.purge_actions(spark, sf0001)]
    assert sums == [r.count() for r in rules] and min(sums) > 0
    again = backups.daily_snapshot_run(spark, sf0001, out=scratch_dir).collect()
    unplanned = [{**r.asDict(), "n_create": 0, "n_copy": 0, "n_purge": 0} for r in first]
    assert sorted(map(str, (r.asDict() for r in again))) == sorted(map(str, unplanned))
    ledger = ActionLedger(spark, f"{scratch_dir}/ledger", AS_OF)
    assert [ledger.planned(r).count() for r in ("backup", "replication", "purge")] == sums
    next_day = backups.daily_snapshot_run(spark, sf0001, as_of=AS_OF + dt.timedelta(days=1), out=scratch_dir)
    assert next_day.agg({"n_create": "sum"}).first()[0] > 0


def test_ledger_goes_on_after_a_stopped_run(spark, scratch_dir):
    from keelson.operators.ledger import ActionLedger

    ledger, schema = ActionLedger(spark, f"{scratch_dir}/ledger", dt.date(2026, 1, 1)), "server string, volume string, action string"
    planned = spark.createDataFrame([("a", None, "create"), ("a", "v", "create"), ("b", "w", "wait")], schema)
    ledger.record("backup", planned, ["server", "volume"], f"{scratch_dir}/1")
    planned.write.parquet(f"{scratch_dir}/2")  # the next rule's table, written by a run that stopped before its log row
    assert ledger.planned("copy") is None
    now_ready = planned.replace("wait", "copy")
    again = ledger.record("backup", now_ready, ["server", "volume"], f"{scratch_dir}/3")
    assert sorted(r["action"] for r in again.collect()) == ["copy", "skip", "skip"]
    assert ledger.record("copy", now_ready, ["server", "volume"], f"{scratch_dir}/4").where("action = 'skip'").isEmpty()
