"""Image rollout, its checks, backup tags and reports on small tables made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from keelson.operators import images as I
from keelson.operators import snapshots as S
from keelson.operators.catalog import roundtrip_differences
from keelson.sources.manifest import manifest_ingest

TAGS = "tags array<struct<Key:string,Value:string>>"
DAY = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def fleet(spark):
    """Server a runs an old image, b the newest one, c has no manifest entry."""
    def group(name):
        return [("Name", "x"), (I.GROUP_TAG, name)]

    manifest = {"Accounts": [{"AccountNumber": "1", "AccountName": "one", "Regions": [
        {"RegionName": "east", "LatestAmiId": "img-1"}, {"RegionName": "east", "LatestAmiId": "img-2"}]}]}
    return {
        "instances": spark.createDataFrame(
            [("i-a", "a", "1", "east", "img-0", "G", "prd", "me", group("ga")), ("i-b", "b", "1", "east", "img-2", None, None, None, group("gb")),
             ("i-c", "c", "2", "east", "img-0", None, None, None, None)],
            "instance_id string, instance_name string, account_number string, region string, current_image_id string, "
            f"instance_group string, env_level string, app_owner string, {TAGS}"),
        "docs": spark.createDataFrame([(1, DAY, json.dumps(manifest)), (2, DAY, "{")], "doc_id long, fetched_at timestamp, body string"),
        "images": spark.createDataFrame([("img-2", "web v2")], "image_id string, name string"),
        "groups": spark.createDataFrame([("ga", "a-lc-web v1"), ("gb", None)], "group_name string, launch_config string"),
        "volumes": spark.createDataFrame(
            [("v2", [("AMI_AUTOMATE", "a")]), ("v1", [("AMI_AUTOMATE", "a"), ("AMI_AUTOMATE", "b")]), ("v1", [("AMI_AUTOMATE", "a")]), ("v3", None)],
            f"volume_id string, {TAGS}"),
        "polls": spark.createDataFrame(
            [(1, "v1", "volume", DAY, 1, "Available", DAY), (2, "v2", "volume", DAY, 1, "in-use", DAY)],
            "poll_id long, resource_id string, kind string, ts timestamp, seq long, state string, received_at timestamp"),
    }


def rollout(fleet):
    return I.image_rollout(fleet["instances"], fleet["docs"], fleet["images"], fleet["groups"], fleet["volumes"])


def test_rollout_covers_outdated_servers_only(fleet):
    assert [tuple(r) for r in rollout(fleet).collect()] == [
        ("i-a", "a", "img-0", "img-2", "web v2", "a-lc-web v2", "ga", "a-lc-web v1", ["v1", "v2"])]


def test_launch_configuration_counts_once_it_is_the_new_one(fleet):
    check = I.launch_config_check(rollout(fleet), fleet["groups"])
    assert [tuple(r) for r in check.collect()] == [("i-a", "ga", "a-lc-web v2", False)]
    done = I.launch_config_check(rollout(fleet), fleet["groups"].replace("a-lc-web v1", "a-lc-web v2"))
    assert [r["applied"] for r in done.collect()] == [True]


def test_volumes_count_as_detached_once_available(fleet):
    drift = I.image_drift(I.latest_image_lookup(fleet["instances"], fleet["docs"]))
    plan = I.volume_detach_plan(drift, fleet["instances"], fleet["volumes"], fleet["polls"])
    assert sorted(tuple(r) for r in plan.collect()) == [("i-a", "v1", True), ("i-a", "v2", False)]


def test_conflicting_manifest_entries_name_the_last_as_winner(fleet):
    rows, bad = manifest_ingest(fleet["docs"])
    assert [tuple(r) for r in I.manifest_conflicts(rows).collect()] == [(1, "1", "east", ["img-1", "img-2"], "img-2")]
    assert [tuple(r) for r in bad.collect()] == [(2, "unparseable")]


def test_backup_tags_replace_old_ones_and_keep_others(spark, fleet):
    snapshots = spark.createDataFrame(
        [("s1", "volume", "a-save-20261201", [("Name", "old"), ("Team", "x"), ("Team", "y")], DAY, "completed"),
         ("s2", "volume", "other", None, DAY, "completed"), ("s3", "db", "a-save-20261201", None, DAY, "available")],
        f"snapshot_id string, kind string, name string, {TAGS}, listed_at timestamp, state string")
    got = S.apply_tags(fleet["instances"], snapshots).collect()
    assert [tuple(r) for r in got] == [("s1", {"Team": "x", "INSTANCE_GROUP": "G", "ENV_LEVEL": "prd", "APP_OWNER": "me", "Name": "a-save-20261201"})]


def test_snapshot_age_quartiles(spark):
    midnight = dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc)
    rows = [("east", "db", midnight - dt.timedelta(days=d)) for d in range(1, 102)] + [("west", "volume", midnight)]
    got = S.snapshot_age_quantiles(spark.createDataFrame(rows, "region string, kind string, created_at timestamp"), "2026-12-31")
    quartiles = {r["region"]: [r["p25"], r["p50"], r["p75"]] for r in got.collect()}
    assert quartiles["west"] == [0, 0, 0]
    assert all(abs(p - want) <= 1 for p, want in zip(quartiles["east"], (26, 51, 76)))


def test_differences_after_a_round_trip_are_reported_per_row(spark):
    source = spark.createDataFrame([("a", None), ("a", None), ("b", "x")], "name string, note string")
    back = spark.createDataFrame([("a", None), ("a", ""), ("b", "x")], "name string, note string")
    got = roundtrip_differences(source, back, ["name"])
    assert sorted(tuple(r) for r in got.collect()) == [("csv_only", "a", 1), ("source_only", "a", 1)]
    assert roundtrip_differences(source, source, ["name"]).isEmpty()
