"""Incremental extract of a table by its keys and a change timestamp, safe to interrupt and resume.

Each run lands the rows whose keys and timestamp no committed run has landed yet, into
``<landing>/data/run=<id>``, and only then commits by writing its log row to ``<landing>/log/run=<id>``.
Readers see committed runs only. Rows without a timestamp and rows that arrive late are therefore landed
once, like all others, and a row whose timestamp moves on is landed again as its new version.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.tables import read_if_exists


def committed_runs(spark: SparkSession, landing: str) -> DataFrame | None:
    return read_if_exists(spark, f"{landing}/log")


def extract_increment(spark: SparkSession, source: DataFrame, landing: str, keys: list[str], ts_col: str,
                      high_mark: dt.datetime | None = None, commit: bool = True) -> str:
    """Land the rows of ``source`` that are new, up to ``high_mark`` if given; return the run id."""
    rows = source if high_mark is None else source.where(F.col(ts_col).isNull() | (F.col(ts_col) <= F.lit(high_mark)))
    if committed_runs(spark, landing) is not None:
        version = [*keys, ts_col]
        landed = landed_rows(spark, landing).select(*[F.col(c).alias(f"landed_{c}") for c in version]).distinct()
        same = [rows[c].eqNullSafe(landed[f"landed_{c}"]) for c in version]
        rows = rows.join(landed, same, "left_anti")
    run_id = uuid.uuid4().hex
    rows.write.mode("errorifexists").parquet(f"{landing}/data/run={run_id}")
    if commit:
        log = spark.createDataFrame([(run_id, high_mark, dt.datetime.now(dt.timezone.utc))],
                                    "run_id string, high_mark timestamp, committed_at timestamp")
        log.write.mode("errorifexists").parquet(f"{landing}/log/run={run_id}")
    return run_id


def landed_rows(spark: SparkSession, landing: str) -> DataFrame:
    """Rows of all committed runs (data of uncommitted runs is ignored)."""
    log = committed_runs(spark, landing)
    data = spark.read.parquet(f"{landing}/data")
    if log is None:
        return data.limit(0).drop("run")
    return data.join(log.select(F.col("run_id").alias("run")), "run", "left_semi").drop("run")


def newest_rows(spark: SparkSession, landing: str, keys: list[str], ts_col: str) -> DataFrame:
    """The newest landed version of each key."""
    landed = landed_rows(spark, landing)
    newest = landed.groupBy(*keys).agg(F.max_by(F.struct(*landed.columns), F.struct(ts_col)).alias("r"))
    return newest.select("r.*")
