"""Checks over landed extracts: counts, first row, multiset comparison, catalog summary."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.timefn import as_date, utc_midnight


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows, repeats and all-null rows included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def first_row(df: DataFrame, order_by: list[str]) -> DataFrame:
    """The first row by ``order_by`` (ascending, nulls last); no row for an empty input."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(1)


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct full rows whose repeat count differs, with ``delta`` = left count - right count.

    One aggregation over the union with signed weights: nulls group together,
    so null equals null and differs from the empty string.
    """
    cols = left.columns
    signed = left.select(*cols, F.lit(1).alias("_w")).unionByName(right.select(*cols, F.lit(-1).alias("_w")))
    return (signed.groupBy(*cols).agg(F.sum("_w").alias("delta"))
            .where(F.col("delta") != 0))


def roundtrip_differences(source: DataFrame, readback: DataFrame, report_cols: list[str]) -> DataFrame:
    """Rows that differ between a source and its read-back copy, by side and count."""
    diff = multiset_difference(source, readback)
    return diff.select(F.when(F.col("delta") > 0, "source_only").otherwise("csv_only").alias("side"),
                       *report_cols, F.abs(F.col("delta")).cast("long").alias("n"))


def reconcile(source: DataFrame, landed: DataFrame) -> DataFrame:
    """One row: row counts of both sides and whether their row multisets are identical. Each side is read once."""
    cols = source.columns
    sides = source.select(*cols, F.lit(1).alias("_s"), F.lit(0).alias("_l")).unionByName(
        landed.select(*cols, F.lit(0).alias("_s"), F.lit(1).alias("_l")))
    rows = sides.groupBy(*cols).agg(F.sum("_s").alias("_s"), F.sum("_l").alias("_l"))
    return rows.agg(F.coalesce(F.sum("_s"), F.lit(0)).alias("source_rows"), F.coalesce(F.sum("_l"), F.lit(0)).alias("landed_rows"),
                    (F.count_if(F.col("_s") != F.col("_l")) == 0).alias("matches"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per top-level column: position, name, type, rows of the table, nulls and the exact number of different values.

    A column is unique and filled when ``distinct_count`` equals ``row_count``. Nulls aren't counted as values;
    lists are equal when they hold equal elements in the same order. Columns of maps can't be compared and fail.
    Each column is read and grouped by itself, so that a task holds different values of one column only.
    """
    profiles = []
    for i, f in enumerate(df.schema.fields):
        values = df.select(F.col(f"`{f.name}`").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        profiles.append(values.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
        ).select(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 "row_count", "null_count", "distinct_count"))
    return reduce(DataFrame.unionByName, profiles)


def catalog_stats_report(catalog: DataFrame, as_of: dt.date | str, stale_days: int = 30) -> DataFrame:
    """Per owner: tables, summed rows and blocks, and tables with stale or missing statistics."""
    limit = F.timestamp_micros(F.unix_micros(utc_midnight(as_date(as_of))) - F.lit(stale_days * 86_400_000_000))
    stale = F.col("last_analyzed").isNull() | (F.col("last_analyzed") < limit)
    return catalog.groupBy("owner").agg(
        F.count(F.lit(1)).alias("tables"),
        F.sum("num_rows").cast("long").alias("total_rows"),
        F.sum("blocks").cast("long").alias("total_blocks"),
        F.sum(F.when(stale, 1).otherwise(0)).cast("long").alias("stale"))
