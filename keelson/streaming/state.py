"""Streams that keep a keyed store current, restartable at any point.

``foreachBatch`` merges each micro-batch into a :class:`~keelson.sources.keyed_store.KeyedStore` under its batch id. A
batch replayed after a restart is merged once, and since the store keeps the greatest row per key, rows may come
late and in any order. The store is all the state there is: the query itself keeps none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keelson.sources.keyed_store import KeyedStore


def file_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``table`` in ``folder`` (files named ``<table>.parquet`` or
    held in a ``<table>.parquet`` folder)."""
    folder = folder.rstrip("/")
    if schema is None:
        schema = spark.read.parquet(f"{folder}/{table}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = f"{folder}/{table}.parquet"
    if _is_local_file(path):
        # A table stored as one file: stream its folder, keeping only that file.
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
    return reader.parquet(path)


def _is_local_file(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in path and os.path.isfile(local)


def start_merging(rows: DataFrame, store: KeyedStore, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start merging the stream ``rows`` into ``store``; by default it ends once all present input is merged."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, [f"{checkpoint_path} {batch_id}"])

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def merge_available(rows: DataFrame, store: KeyedStore, checkpoint_path: str) -> None:
    """Merge all present input of the stream, from where the last run ended."""
    query = start_merging(rows, store, checkpoint_path)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
