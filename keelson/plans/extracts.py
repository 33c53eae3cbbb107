"""Extract and export jobs over the database catalog table ``catalog_tables``.

The landing jobs write under a fresh folder of the shared working folder and
return what they wrote, read back, so the result shows what a reader of the
landed files gets.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import catalog as C
from keelson.operators import incremental as INC
from keelson.plans import AS_OF
from keelson.session import new_run_folder
from keelson.sources import files as FS
from keelson.sources.jdbc import strip_sql_text
from keelson.sources.tables import Tables, read_table

CATALOG_REPORT_COLUMNS = ["table_name", "owner", "comments"]
FLEET_TABLES = ["instances", "volumes", "scaling_groups", "db_instances", "snapshots", "snapshot_sizes", "status_log",
                "images", "manifest_docs", "word_lists", "word_pairs", "catalog_tables"]
SNAPSHOTS_WITH_SIZES = """
SELECT s.snapshot_id, s.kind, s.region, s.name, s.state, s.created_at, s.encrypted, s.description, z.size_gib
FROM snapshots s LEFT JOIN snapshot_sizes z ON z.snapshot_id = s.snapshot_id
"""


def parquet_write(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land the catalog as Parquet in a new path (an existing path is refused) and read it back."""
    out = out or new_run_folder(spark, "parquet-landing")
    FS.parquet_write(Tables(spark, folder).catalog_tables, out)
    return FS.parquet_read(spark, out)


def parquet_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    return FS.parquet_schema_report(spark, f"{folder.rstrip('/')}/snapshots.parquet")


def csv_export(spark: SparkSession, folder: str, num_files: int = 1, out: str | None = None) -> DataFrame:
    """Export the catalog as headed CSV in ``num_files`` files and read it back with the source schema."""
    cat = Tables(spark, folder).catalog_tables
    out = out or new_run_folder(spark, "csv-export")
    FS.csv_export(cat, out, num_files)
    return FS.csv_read(spark, out, cat.schema)


def csv_roundtrip_check(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rows whose repeat count differs between the catalog and its CSV export read back."""
    cat = Tables(spark, folder).catalog_tables
    out = out or new_run_folder(spark, "csv-roundtrip")
    FS.csv_export(cat, out, 1)
    back = FS.csv_read(spark, out, cat.schema)
    return C.roundtrip_differences(cat, back, CATALOG_REPORT_COLUMNS)


def text_unload(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Unload four catalog columns as comma-delimited lines with 'null' for nulls; read the lines back."""
    cat = Tables(spark, folder).catalog_tables
    out = out or new_run_folder(spark, "text-unload")
    FS.text_write(FS.delimited_lines(cat, ["table_name", "owner", "num_rows", "status"]), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def spool_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Spool 'owner|table|comments' report lines, ordered, into one text file; lines over 1000 are wrapped."""
    cat = Tables(spark, folder).catalog_tables
    out = out or new_run_folder(spark, "spool")
    line = F.concat(F.col("owner"), F.lit("|"), F.col("table_name"), F.lit("|"), F.coalesce(F.col("comments"), F.lit("")))
    lines = FS.spool_lines(cat, line, [F.col("owner"), F.col("table_name")], linesize=1000)
    FS.spool_write(lines, out)
    return lines.select("line")


def query_extract_landing(spark: SparkSession, folder: str, sql: str = SNAPSHOTS_WITH_SIZES, out: str | None = None) -> DataFrame:
    """Run SQL text over the snapshot tables, land the result, write a report of it beside it, and export it as one CSV file."""
    out = out or new_run_folder(spark, "query-extract")
    # The tables are views of a session of their own, so that the caller's views stay as they are.
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    for table in ("snapshots", "snapshot_sizes"):
        read_table(session, folder, table).createOrReplaceTempView(table)
    report, exported = FS.land_and_export(session.sql(strip_sql_text(sql)), f"{out}/landed", f"{out}/csv")
    report.write.json(f"{out}/report")
    return exported


def all_tables_landing(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land every table of the fleet database as ``<out>/<table>``, replacing it, and profile the landed columns."""
    out = out or new_run_folder(spark, "all-tables")
    profiles = []
    for table in FLEET_TABLES:
        FS.parquet_write(read_table(spark, folder, table), f"{out}/{table}", "overwrite")
        profiles.append(C.profile_columns(FS.parquet_read(spark, f"{out}/{table}")).select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, profiles)


def extract_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return C.row_count(read_table(spark, folder, "catalog_tables"))


def first_row(spark: SparkSession, folder: str) -> DataFrame:
    return C.first_row(read_table(spark, folder, "catalog_tables"), ["table_name", "owner"])


def catalog_stats_report(spark: SparkSession, folder: str) -> DataFrame:
    return C.catalog_stats_report(read_table(spark, folder, "catalog_tables"), AS_OF, 30)


def extract_reconciliation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land the catalog, then compare source and landed copy by counts and row multisets."""
    cat = read_table(spark, folder, "catalog_tables")
    out = out or new_run_folder(spark, "reconcile")
    FS.parquet_write(cat, out)
    return C.reconcile(cat, FS.parquet_read(spark, out))


def incremental_catalog_extract(spark: SparkSession, folder: str, landing: str | None = None) -> DataFrame:
    """Land the catalog incrementally by ``last_analyzed``: a run as of one month before ``AS_OF``,
    then a run up to the newest statistics; return the newest version of each table."""
    cat = read_table(spark, folder, "catalog_tables")
    landing = landing or new_run_folder(spark, "incremental-catalog")
    first_cut = dt.datetime.combine(AS_OF, dt.time(), dt.timezone.utc) - dt.timedelta(days=30)
    keys = ["table_name", "owner"]
    if INC.committed_runs(spark, landing) is None:
        INC.extract_increment(spark, cat, landing, keys, "last_analyzed", high_mark=first_cut)
    INC.extract_increment(spark, cat, landing, keys, "last_analyzed")
    return INC.newest_rows(spark, landing, keys, "last_analyzed").select(*cat.columns)
