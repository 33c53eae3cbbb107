"""A stored table with one current row per key, updated by merging batches of rows.

Rows live in buckets, dealt by a hash of their key. A merge brings the new rows together with the stored rows of
the buckets they touch, keeps per key the row that comes last in the store's order, and writes these buckets anew.
The others stay where they are. Which folder holds a bucket is told by the log: a merge counts once its log row is
written, and readers never see one that was cut short. The log also names the batches merged, so a batch is merged
once however often it comes. One merge runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from keelson.sources.tables import read_if_exists

BUCKETS = 16
LOG_SCHEMA = "version long, folder string, touched array<int>, buckets int, batches array<string>"


class KeyedStore:
    """The store in folder ``path``: rows have ``schema``, their key is ``key``, and the greatest ``order`` stays.

    ``buckets`` counts for a new store; an existing one keeps its number.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: list[str], order: list[str], buckets: int = BUCKETS):
        self.spark, self.path, self.schema, self.key, self.order, self.buckets = spark, path, schema, key, order, buckets

    def _log(self) -> list[Row]:
        log = read_if_exists(self.spark, f"{self.path}/log", LOG_SCHEMA)
        return [] if log is None else log.orderBy("version").collect()  # one row per merge

    def merged_batches(self) -> set[str]:
        return {batch for row in self._log() for batch in row["batches"]}

    def _stored(self, log: list[Row], touched: set[int] | None = None) -> DataFrame:
        folders = {bucket: row["folder"] for row in log for bucket in row["touched"]}
        paths = [f"{self.path}/data/{folder}/bucket={bucket}" for bucket, folder in sorted(folders.items())
                 if touched is None or bucket in touched]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _newest(self, rows: DataFrame, *extra: str) -> DataFrame:
        return rows.groupBy(*extra, *self.key).agg(F.max_by(F.struct(*rows.columns), F.struct(*self.order)).alias("r")).select("r.*")

    def merge(self, rows: DataFrame, batches: list[str], commit: bool = True) -> None:
        """Merge ``rows``, which make up ``batches``; batches that are all merged already change nothing."""
        log = self._log()
        if set(batches) <= {batch for row in log for batch in row["batches"]}:
            return
        buckets = log[0]["buckets"] if log else self.buckets
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(buckets)).cast("int")
        rows = rows.select(*self._stored([]).columns)
        touched = {r["bucket"] for r in rows.select(bucket.alias("bucket")).distinct().collect()}
        folder = uuid.uuid4().hex
        # Rows are reduced before they are dealt to buckets: a key listed very often is then one row per task.
        both = self._newest(rows).unionByName(self._stored(log, touched)).withColumn("bucket", bucket)
        self._newest(both.repartition("bucket"), "bucket").write.partitionBy("bucket").parquet(f"{self.path}/data/{folder}")
        if commit:
            row = (len(log), folder, sorted(touched), buckets, batches)
            self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def read(self) -> DataFrame:
        """The current row of every key."""
        return self._stored(self._log())
