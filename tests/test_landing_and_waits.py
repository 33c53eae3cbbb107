"""Text imports, column profiles, waits and retention periods on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from keelson.functions.fleet import daily_name
from keelson.operators import images as I
from keelson.operators import snapshots as S
from keelson.operators.catalog import profile_columns, reconcile
from keelson.operators.polling import wait_history
from keelson.plans import extracts
from keelson.sources import files as FS
from tests.conftest import duck, spark_rows

UTC = dt.timezone.utc
START = dt.datetime(2026, 12, 1, 23, 55, tzinfo=UTC)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def test_text_import_sets_unfit_lines_aside(spark, scratch_dir):
    schema = spark.createDataFrame([], "name string, n long, t timestamp").schema
    good = ["a|1|2026-12-31 23:59:59", " b\t|-9223372036854775808|null", "|null|null", "null|7|null", "cr\r|7|null", "a|1|2026-12-31 23:59:59"]
    bad = ["", "a|1", "a|1|null|", "a|9223372036854775808|null", "a|+1|null", "a| 1|null", "a|1.0|null", "a||null",
           "a|1|2026-02-30 00:00:00", "a|1|2026-12-31", "a|1|2026-12-31 24:00:00", "a|1|2026-12-31 10:00:00 ", "a|null |null"]
    os.makedirs(f"{scratch_dir}/text")
    with open(f"{scratch_dir}/text/part", "w", newline="") as file:
        file.write("".join(line + "\n" for line in good + bad))
    landed = FS.delimited_import(spark, f"{scratch_dir}/text", schema, f"{scratch_dir}/landed", f"{scratch_dir}/bad", sep="|")
    time = dt.datetime(2026, 12, 31, 23, 59, 59, tzinfo=UTC)
    assert sorted(spark_rows(landed), key=repr) == sorted(
        [("a", 1, time), (" b\t", -2**63, None), ("", None, None), (None, 7, None), ("cr\r", 7, None), ("a", 1, time)], key=repr)
    assert landed.schema == schema
    aside = spark.read.option("lineSep", "\n").text(f"{scratch_dir}/bad")
    assert sorted(r[0] for r in aside.collect()) == sorted(bad)


def test_profile_of_odd_columns(spark):
    df = spark.createDataFrame([("a", [None, "x"], None), ("A", [None, "x"], None), (None, [], None), ("a ", None, None), ("a", ["x", None], None)],
                               "`a.b` string, l array<string>, n int")
    assert [tuple(r) for r in profile_columns(df).orderBy("position").collect()] == [
        (0, "a.b", "string", 5, 1, 3), (1, "l", "array<string>", 5, 1, 3), (2, "n", "int", 5, 5, 0)]
    assert [tuple(r)[3:] for r in profile_columns(df.limit(0)).collect()] == [(0, 0, 0)] * 3


def test_all_tables_land_and_rerun(spark, sf0001, scratch_dir):
    first = sorted(spark_rows(extracts.all_tables_landing(spark, sf0001, scratch_dir)))
    assert sorted(spark_rows(extracts.all_tables_landing(spark, sf0001, scratch_dir))) == first
    con = duck(sf0001)
    for table, _, column, _, *counts in first:
        want = con.execute(f'SELECT count(*), count(*) - count("{column}"), count(DISTINCT "{column}") FROM {table}').fetchone()
        assert tuple(counts) == want, (table, column)
    assert {row[0] for row in first} == set(extracts.FLEET_TABLES)


def test_reconcile_counts_both_sides(spark):
    left = spark.createDataFrame([(1, None), (1, None), (2, "")], "a int, b string")
    assert tuple(reconcile(left, left).first()) == (3, 3, True)
    assert tuple(reconcile(left, left.distinct()).first()) == (3, 2, False)
    assert tuple(reconcile(left.limit(0), left.limit(0)).first()) == (0, 0, True)


def test_waits_split_after_ten_minutes(spark):
    """Polls 10 minutes apart share a wait, a microsecond more parts them; copies and order don't matter."""
    late = at(20) + dt.timedelta(minutes=10, microseconds=1)
    polls = [(1, "v", "volume", at(0), "creating"), (3, "v", "volume", at(20), None), (2, "v", "volume", at(10), " Available "),
             (2, "v", "volume", at(10), " Available "), (4, "v", "volume", late, "in-use"), (5, "v", "db_snapshot", at(1), "completed"),
             (6, "w", "other", dt.datetime(1969, 12, 31, 23, 59, tzinfo=UTC), "available"),
             (7, "w", "other", dt.datetime(1970, 1, 1, 0, 9, 30, tzinfo=UTC), "available")]
    log = spark.createDataFrame(polls, "poll_id long, resource_id string, kind string, ts timestamp, state string")
    assert sorted(spark_rows(wait_history(log)), key=repr) == sorted([
        ("v", "volume", at(0), at(20), 3, at(10)), ("v", "volume", late, late, 1, None), ("v", "db_snapshot", at(1), at(1), 1, None),
        ("w", "other", polls[6][3], polls[6][3], 1, None), ("w", "other", polls[7][3], polls[7][3], 1, None)], key=repr)


def test_retention_counts_a_snapshot_once(spark):
    """Two servers share a name, so their snapshot fits both; it is two days old and has no known size."""
    instances = spark.createDataFrame([("i1", "a", None), ("i2", "a", None)], "instance_id string, instance_name string, region string")
    day = dt.datetime(2026, 12, 29, 23, 59, tzinfo=UTC)
    snapshots = spark.createDataFrame(
        [("s1", "db", "us-east-1", "a", None, "manual", "failed", day, day), ("s2", "volume", "us-east-1", None, "a-save-x", None, "error", day, day),
         ("s3", "volume", "eu-west-1", None, "a-save-x", None, "error", day, day), ("s4", "db", "us-east-1", "b", "b", "manual", "failed", day, day)],
        "snapshot_id string, kind string, region string, instance_name string, name string, snapshot_type string, state string, "
        "created_at timestamp, listed_at timestamp")
    sizes = spark.createDataFrame([("s2", 5), ("s9", 7)], "snapshot_id string, size_gib int")
    rows = S.retention_what_if(instances, snapshots, sizes, "2026-12-31", longest=3).orderBy("retention_days", "kind")
    assert [tuple(r) for r in rows.collect()] == [
        (d, "us-east-1", k, int(d < 2), int(d >= 2), size * (d < 2), size * (d >= 2)) for d in range(4) for k, size in (("db", 0), ("volume", 5))]


def test_copy_gap_needs_a_copy_in_the_other_region(spark):
    instances = spark.createDataFrame([("i1", "a", None)], "instance_id string, instance_name string, region string")
    name = instances.select(daily_name(instances.instance_name, dt.date(2026, 12, 31))).first()[0]
    rows = [("s1", "db", "us-east-1", name, "available", None), ("s2", "volume", "us-east-1", name, "completed", None),
            ("s3", "volume", "us-east-1", name, "pending", None), ("c1", "db", "us-west-2", name, "available", "s1"),
            ("c2", "volume", "us-east-1", name, "pending", "s2"), ("c3", "db", "us-west-2", name, "available", "s2")]
    snapshots = spark.createDataFrame([(*r, START) for r in rows], "snapshot_id string, kind string, region string, name string, state string, "
                                      "source_snapshot_id string, listed_at timestamp")
    assert [tuple(r) for r in S.copy_gaps(instances, snapshots, "2026-12-31").collect()] == [("i1", "s2", "volume")]


def test_outdated_since_the_first_other_image(spark):
    """The image returns once, one document names none, and one is cut off."""
    def body(image):
        image = f'"{image}"' if image else "null"
        return '{"Accounts":[{"AccountNumber":"1","Regions":[{"RegionName":"r","LatestAmiId":%s}]}]}' % image

    named = ["a", "b", "a", "c", None, "c", "b", "d"]
    docs = [(i, at(i), body(image)) for i, image in enumerate(named)] + [(99, at(99), "{")]
    instances = spark.createDataFrame([("old", "1", "r", "a"), ("new", "1", "r", "d"), ("never", "1", "r", "z"), ("away", "2", "r", "a")],
                                      "instance_id string, account_number string, region string, current_image_id string")
    schema = "doc_id long, fetched_at timestamp, body string"
    got = spark_rows(I.image_outdated_since(instances, spark.createDataFrame(docs, schema)))
    assert sorted(got) == [("never", "z", "d", at(0), 4), ("old", "a", "d", at(3), 3)]
    none_at_last = spark.createDataFrame(docs + [(100, at(100), body(None))], schema)
    assert I.image_outdated_since(instances, none_at_last).count() == 0


def test_columns_are_profiled_one_by_one(spark):
    """No row is repeated for each column, which would fill a task with the values of all of them."""
    df = spark.createDataFrame([(1, "a", [1, None]), (1, None, [1, None]), (2, "", None)], "n int, `s.t` string, value array<int>")
    got = profile_columns(df)
    assert "Expand" not in got._jdf.queryExecution().toString()
    assert sorted(map(tuple, got.collect())) == [
        (0, "n", "int", 3, 0, 2), (1, "s.t", "string", 3, 1, 2), (2, "value", "array<int>", 3, 1, 1)]
