"""File sinks, JDBC helpers, restartable streams and the daily inventory merge."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keelson.operators.catalog import multiset_difference, reconcile
from keelson.operators.inventory import merge_days, snapshot_store
from keelson.operators.snapshots import SNAPSHOT_STATE_COLUMNS, snapshot_current_state
from keelson.sources import files as FS
from keelson.sources.keyed_store import KeyedStore
from keelson.sources.jdbc import jdbc_parallel_scan, partition_options, strip_sql_text
from keelson.streaming.state import file_stream, merge_available
from tests.conftest import norm_rows

UTC = dt.timezone.utc
AWKWARD = "i int, s string, t timestamp"


def awkward_rows():
    t = dt.datetime(2026, 5, 1, 12, 0, 0, 123456, tzinfo=UTC)
    return [(1, None, t), (2, "", None), (3, " a ", t), (4, 'a,"b"', t), (5, "line1\nline2", t),
            (6, "tab\there", t), (7, "naïve ünïcode", t), (8, '""', t), (9, "x\\", t), (9, "x\\", t)]


def test_csv_round_trip_is_exact(spark, scratch_dir):
    df = spark.createDataFrame(awkward_rows(), AWKWARD)
    path = os.path.join(scratch_dir, "csv")
    FS.csv_export(df, path, num_files=2)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 2
    for f in files:
        with open(os.path.join(path, f), encoding="utf-8") as fh:
            assert fh.readline().strip() == "i,s,t"
    back = FS.csv_read(spark, path, df.schema)
    assert multiset_difference(df, back).count() == 0
    FS.csv_export(df, path)  # rerun replaces the folder
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1


def test_one_csv_file_is_written_and_read_by_many_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(FS, "ROWS_PER_PART", 3)
    long_text = '"first"\n' + "\n".join(f'line {i}, "quoted"\r' for i in range(40)) + "\n\n"
    rows = [*awkward_rows(), (10, long_text, None), (11, '"\n"', None), (12, "\n", None)] * 2
    df = spark.createDataFrame(rows, AWKWARD).withColumnRenamed("s", "text\nof the row").repartition(3)
    path = os.path.join(scratch_dir, "a b")
    FS.csv_export(df, path)
    assert os.listdir(scratch_dir) == ["a b"] and len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for split_bytes in ("20", "150"):
            spark.conf.set("spark.sql.files.openCostInBytes", "0")
            spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
            back = FS.csv_read(spark, path, df.schema)
            assert back.rdd.getNumPartitions() > 10
            assert norm_rows(back.collect()) == norm_rows(rows)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_parquet_write_refuses_existing_path(spark, scratch_dir):
    df = spark.createDataFrame(awkward_rows(), AWKWARD)
    path = os.path.join(scratch_dir, "landed")
    FS.parquet_write(df, path)
    with pytest.raises(Exception):
        FS.parquet_write(df, path)
    assert reconcile(df, FS.parquet_read(spark, path)).first()["matches"] is True
    assert reconcile(df, FS.parquet_read(spark, path).limit(3)).first()["matches"] is False


def test_text_unload_marks_nulls_and_fails_on_separator(spark, scratch_dir):
    df = spark.createDataFrame([("a", None, 10), ("b", "x", None)], "a string, b string, n long")
    lines = [r.line for r in FS.delimited_lines(df, ["a", "b", "n"]).collect()]
    assert sorted(lines) == ["a,null,10", "b,x,null"]
    bad = spark.createDataFrame([("a,b",)], "a string")
    with pytest.raises(Exception):
        FS.text_write(FS.delimited_lines(bad, ["a"]), os.path.join(scratch_dir, "t"))
    nl = spark.createDataFrame([("a\nb",)], "a string")
    with pytest.raises(Exception):
        FS.delimited_lines(nl, ["a"]).collect()


def test_spool_trims_orders_and_wraps(spark, scratch_dir):
    df = spark.createDataFrame([("b", " x  "), ("a", "y" * 1000 + "   ")], "k string, v string")
    lines = FS.spool_lines(df, F.col("v"), [F.col("k")])
    assert [r.line for r in lines.collect()] == ["y" * 1000, " x"]
    FS.spool_write(lines, os.path.join(scratch_dir, "spool"))
    with open(next(os.path.join(scratch_dir, "spool", f) for f in os.listdir(os.path.join(scratch_dir, "spool"))
                   if f.startswith("part-"))) as fh:
        assert fh.read() == "y" * 1000 + "\n x\n"
    wide = spark.createDataFrame([("a", "é" * 2000 + "\n" + "z" * 1001)], "k string, v string")
    assert FS.spool_lines(wide, F.col("v"), [F.col("k")]).first().line == "\n".join(["é" * 1000, "é" * 1000, "z" * 1000, "z"])


def test_spooled_lines_keep_their_order_when_many_tasks_write(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(FS, "ROWS_PER_PART", 7)
    df = spark.range(200).select(F.format_string("%03d", "id").alias("k")).repartition(5)
    path = os.path.join(scratch_dir, "spool")
    FS.spool_write(FS.spool_lines(df, F.col("k"), [F.col("k")]), path)
    names = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(names) == 1
    with open(os.path.join(path, names[0])) as fh:
        assert fh.read() == "".join(f"{i:03d}\n" for i in range(200))


def test_query_result_is_landed_reported_and_exported(spark, scratch_dir):
    df = spark.createDataFrame(awkward_rows(), AWKWARD)
    landing, csv = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "csv")
    report, exported = FS.land_and_export(df, landing, csv)
    assert report.first().row_count == 10 and report.first().schema == "struct<i:int,s:string,t:timestamp>"
    assert multiset_difference(df, exported).count() == 0
    with pytest.raises(Exception):
        FS.land_and_export(df, landing, csv)
    empty, _ = FS.land_and_export(df.limit(0), f"{landing}2", csv)
    assert empty.first().row_count == 0 and empty.first().first_row is None


def test_sql_text_and_partition_options():
    assert strip_sql_text("SELECT a FROM t WHERE s = 'x;--y' ; -- note\n") == "SELECT a FROM t WHERE s = 'x;--y'"
    assert strip_sql_text("SELECT 1;\n") == "SELECT 1"
    assert strip_sql_text("SELECT 1; /* the caller's note */") == "SELECT 1"
    assert partition_options("blocks", 4, 0, 100) == {"partitionColumn": "blocks", "lowerBound": "0",
                                                      "upperBound": "100", "numPartitions": "4"}
    assert partition_options("blocks", 4, 5, 5) == {}


def test_parallel_scan_needs_split_column(spark):
    with pytest.raises(ValueError):
        jdbc_parallel_scan(spark, "jdbc:none", "SELECT 1", split_by=None, num_readers=2)


def test_schema_report_lists_columns(spark, sf0001):
    rep = FS.parquet_schema_report(spark, os.path.join(sf0001, "snapshots.parquet")).collect()
    assert rep[0].position == 0 and rep[0].column_name == "snapshot_id"
    assert any(r.data_type == "array<struct<Key:string,Value:string>>" for r in rep)


def test_schema_report_tells_required_columns(spark, scratch_dir):
    path = os.path.join(scratch_dir, "a b.parquet")
    schema = pa.schema([pa.field("id", pa.int64(), nullable=False), pa.field("name", pa.string())])
    pq.write_table(pa.table({"id": [1], "name": ["x"]}, schema=schema), path)
    assert [(r.column_name, r.nullable) for r in FS.parquet_schema_report(spark, path).collect()] == [("id", False), ("name", True)]


@pytest.mark.parametrize("n_rows", [0, 2])
def test_csv_export_writes_as_many_files_as_asked(spark, scratch_dir, n_rows):
    df = spark.createDataFrame(awkward_rows(), AWKWARD).limit(n_rows)
    FS.csv_export(df, scratch_dir, num_files=4)
    files = [os.path.join(scratch_dir, f) for f in os.listdir(scratch_dir) if f.endswith(".csv")]
    assert len(files) == 4 and all(open(f, encoding="utf-8").readline() == "i,s,t\n" for f in files)
    assert FS.csv_read(spark, scratch_dir, df.schema).count() == n_rows


def _split_into_parts(spark, src, folder, n):
    df = spark.read.parquet(src).withColumn("_part", F.pmod(F.xxhash64("snapshot_id"), F.lit(n)))
    for k in range(n):
        df.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(f"{folder}/part{k}")


def test_listing_stream_restarts_without_loss(spark, sf0001, scratch_dir):
    src = os.path.join(sf0001, "snapshots.parquet")
    staged = os.path.join(scratch_dir, "staged")
    _split_into_parts(spark, src, staged, 3)
    inbox = os.path.join(scratch_dir, "inbox", "snapshots.parquet")
    os.makedirs(inbox)
    schema = spark.read.parquet(src).schema
    out = os.path.join(scratch_dir, "out")
    store = snapshot_store(spark, f"{out}/store")

    def move(k):
        for f in os.listdir(f"{staged}/part{k}"):
            if f.endswith(".parquet"):
                os.link(f"{staged}/part{k}/{f}", f"{inbox}/p{k}-{f}")

    def run():
        stream = file_stream(spark, os.path.dirname(inbox), "snapshots", schema)
        merge_available(stream, store, f"{out}/ckpt")

    move(0)
    run()
    move(1)
    move(2)
    run()  # restart from the checkpoint with new files
    run()  # nothing new: replays change nothing
    want = snapshot_current_state(spark.read.parquet(src)).select(*SNAPSHOT_STATE_COLUMNS)
    assert norm_rows(store.read().collect()) == norm_rows(want.collect())
    assert len(store.merged_batches()) == 2


def test_inventory_merges_days_in_order_and_resumes(spark, sf0001, scratch_dir):
    snaps = spark.read.parquet(os.path.join(sf0001, "snapshots.parquet")).where("listed_at < timestamp '2026-09-12'")
    store = snapshot_store(spark, os.path.join(scratch_dir, "inventory"))
    on_time = snaps.where(F.crc32(F.col("snapshot_id").cast("binary")) % 5 > 0)
    days = sorted({r["listed_at"].date() for r in on_time.select("listed_at").collect()})
    assert merge_days(on_time, store, max_merges=3) == 3
    merged = store.merged_batches()
    assert {m[:10] for m in merged} == {str(d) for d in days[:3]}
    store.merge(on_time, ["cut short"], commit=False)  # stopped before its commit: nobody sees it
    assert store.read().agg(F.max("listed_at")).first()[0].date() == days[2]
    assert merge_days(on_time, store, days_at_once=4) == -(-(len(days) - 3) // 4)
    merge_days(snaps, store, days_at_once=50)  # late rows of days that were merged before
    want = snapshot_current_state(snaps).select(*SNAPSHOT_STATE_COLUMNS)
    assert norm_rows(store.read().collect()) == norm_rows(want.collect())
    assert merge_days(snaps, store) == 0


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, scratch_dir):
    store = KeyedStore(spark, scratch_dir, "k string, at int, v string", key=["k"], order=["at", "v"], buckets=8)
    store.merge(spark.createDataFrame([(str(i), 1, "old") for i in range(100)], "k string, at int, v string"), ["a"])
    before = {f for f in store.read().inputFiles()}
    store.merge(spark.createDataFrame([("7", 2, "new"), ("7", 0, "late"), ("7", 2, "new")], "k string, at int, v string"), ["b"])
    assert len(before - set(store.read().inputFiles())) == 1
    assert store.read().count() == 100 and [tuple(r) for r in store.read().where("v <> 'old'").collect()] == [("7", 2, "new")]
    store.merge(spark.createDataFrame([("7", 3, "again")], "k string, at int, v string"), ["b"])  # a batch counts once
    assert store.read().where("v = 'again'").isEmpty()


def test_incremental_extract_survives_an_interrupted_run(spark, sf0001, scratch_dir):
    from keelson.operators import incremental as INC
    cat = spark.read.parquet(os.path.join(sf0001, "catalog_tables.parquet"))
    landing, keys = os.path.join(scratch_dir, "landing"), ["table_name", "owner"]
    INC.extract_increment(spark, cat, landing, keys, "last_analyzed", high_mark=dt.datetime(2026, 6, 1, tzinfo=UTC))
    INC.extract_increment(spark, cat, landing, keys, "last_analyzed", commit=False)  # stopped before its commit
    INC.extract_increment(spark, cat, landing, keys, "last_analyzed")
    INC.extract_increment(spark, cat, landing, keys, "last_analyzed")  # nothing new
    assert multiset_difference(cat, INC.landed_rows(spark, landing).select(*cat.columns)).count() == 0


def test_incremental_extract_of_null_late_and_changed_timestamps(spark, scratch_dir):
    from keelson.operators import incremental as INC
    day, schema = dt.datetime(2026, 6, 1, tzinfo=UTC), "name string, at timestamp"
    steps = [[("a", None)], [("a", None), ("b", day)], [("a", None), ("b", day), ("late", day), ("new", None)],
             [("a", day), ("b", day + dt.timedelta(1)), ("late", day), ("new", None)]]
    for rows in steps:
        INC.extract_increment(spark, spark.createDataFrame(rows, schema), scratch_dir, ["name"], "at")
    assert INC.landed_rows(spark, scratch_dir).count() == 6
    newest = INC.newest_rows(spark, scratch_dir, ["name"], "at")
    assert norm_rows(newest.collect()) == norm_rows(spark.createDataFrame(steps[-1], schema).collect())


def test_server_whose_name_ends_in_save(spark):
    from keelson.functions.fleet import marker_prefixes, owner_of_dated_name
    names = spark.createDataFrame([("a-save-save-20261201",), ("a-save-20261201\n",)], "name string")
    got = names.select(marker_prefixes(F.col("name")).alias("p"), owner_of_dated_name(F.col("name")).alias("o")).collect()
    assert got[0]["p"] == ["a", "a-save"] and got[0]["o"] == "a-save" and got[1]["o"] is None


def test_readiness_and_freshness_streams_equal_batch_rules(spark, sf001, scratch_dir):
    from keelson.operators.polling import resource_readiness
    from keelson.operators.snapshots import snapshot_owner
    from keelson.plans import streams
    got = streams.readiness_stream(spark, sf001, out=os.path.join(scratch_dir, "r"))
    want = resource_readiness(spark.read.parquet(os.path.join(sf001, "status_log.parquet")))
    assert norm_rows(got.select(*want.columns).collect()) == norm_rows(want.collect())

    snaps = spark.read.parquet(os.path.join(sf001, "snapshots.parquet"))
    fresh = streams.backup_freshness_stream(spark, sf001, out=os.path.join(scratch_dir, "f"))
    owned = snaps.select(snapshot_owner(F.col("kind"), F.col("instance_name"), F.col("name")).alias("owner_name"),
                         "snapshot_id", "created_at").where(F.col("owner_name").isNotNull())
    batch = owned.groupBy("owner_name").agg(F.max("created_at").alias("latest_created"),
                                            F.countDistinct("snapshot_id").alias("n_snapshots"))
    assert norm_rows(fresh.select(*batch.columns).collect()) == norm_rows(batch.collect())
