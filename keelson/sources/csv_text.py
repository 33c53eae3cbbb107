"""One CSV file, written and read by many tasks.

Tasks write their parts of a file side by side, each at its own place. To read a file in splits although values
may hold line breaks, the quotes before each split are counted: after an odd number, a line break belongs to a value.
"""

from __future__ import annotations

import os
import re
import shutil
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as a path of the operating system; None if it lies in another kind of store."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.makeQualified(place).toUri().getPath() if system.getUri().getScheme() == "file" else None


def append_files(spark: SparkSession, folder: str, target: str) -> None:
    """Append the files that Spark wrote to ``folder`` to the file ``target`` in their order, one task per file.

    Both are on a mount that all tasks share.
    """
    names = [n for n in os.listdir(folder) if n.startswith("part-")]
    names.sort(key=lambda n: tuple(map(int, re.match(r"part-(\d+)-.*-c(\d+)", n).groups())))
    start, pieces = os.path.getsize(target), []
    for name in names:
        end = start + os.path.getsize(f"{folder}/{name}")
        pieces.append((f"{folder}/{name}", start, end))
        start = end

    def place(piece: tuple[str, int, int]) -> None:
        source, start, end = piece
        with open(source, "rb") as part, open(target, "r+b") as whole:
            whole.seek(start)
            shutil.copyfileobj(part, whole, 1 << 20)
            if whole.tell() != end:
                raise OSError(f"{source} has changed while it was copied")

    if pieces:
        spark.sparkContext.parallelize(pieces, len(pieces)).foreach(place)


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the lines of splits, given in order.

    A record that lies in several splits comes in pieces, with the number of the split it begins in as ``broken``.
    """
    split, origin, header, inside, lines = None, None, False, False, []

    def rows(texts: pa.Array, broken: int | None, header: bool) -> pa.RecordBatch:
        n = len(texts)
        return pa.RecordBatch.from_arrays(
            [pa.array([broken] + [None] * (n - 1), pa.int32()), pa.array([split] * n, pa.int32()),
             pa.array([header] + [False] * (n - 1), pa.bool_()), texts], ["broken", "split", "header", "text"])

    def rest() -> Iterator[pa.RecordBatch]:
        if lines:
            values = pa.concat_arrays(lines)
            whole = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield rows(pc.binary_join(whole, b"\n"), split if origin is None else origin, header)

    for batch in batches:
        numbers = batch.column("split").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if numbers[a] != split:
                yield from rest()
                split, lines = int(numbers[a]), []
                origin, header = batch.column("origin")[a].as_py(), batch.column("first")[a].as_py()
                inside = origin is not None
            values = batch.column("value").slice(a, b - a)
            open_after = (np.cumsum(pc.count_substring(values, '"').to_numpy()) + inside) % 2 == 1
            inside = bool(open_after[-1])
            ends = np.flatnonzero(~open_after) + 1
            if len(ends):
                before = sum(map(len, lines))
                bounds = pa.array(np.concatenate([[0], ends + before]), pa.int32())
                joined = pa.ListArray.from_arrays(bounds, pa.concat_arrays([*lines, values]))
                yield rows(pc.binary_join(joined, b"\n"), origin, header)
                origin, header, lines = None, False, []
                values = values.slice(int(ends[-1]))
            if len(values):
                lines.append(values)
    yield from rest()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of headed CSV files as ``text``, without the headers. Quotes in values are doubled, lines end at line feeds."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        (F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))).alias("quotes"))
    found = lines.groupBy("file", "start").agg(F.sum("quotes").alias("quotes"), F.max(F.col("quotes") % 2).alias("odd"))
    splits, crossing, last, inside, origin = [], set(), None, False, None
    for number, s in enumerate(found.orderBy("file", "start").collect()):
        first = s.file != last
        if first:
            last, inside = s.file, False
        splits.append((s.file, s.start, number, origin if inside else None, first))
        inside_after = inside ^ (s.quotes % 2 == 1)
        if inside or inside_after:
            crossing.add(number)
        if not inside or s.odd:  # a record that is open at the end began in this split
            origin = number
        inside = inside_after
    table = spark.createDataFrame(splits, "file string, start long, split int, origin int, first boolean")
    numbered = lines.join(F.broadcast(table), ["file", "start"]).select("value", "split", "origin", "first")

    def joined(some: DataFrame) -> DataFrame:
        return some.mapInArrow(_join_lines, "broken int, split int, header boolean, text binary")

    records = joined(numbered).where("broken IS NULL AND NOT header").select(F.col("text").cast("string"))
    if crossing:
        pieces = joined(numbered.where(F.col("split").isin(*crossing))).where("broken IS NOT NULL")
        in_order = F.array_sort(F.collect_list(F.struct("split", F.col("text").cast("string").alias("text"))))
        whole = pieces.groupBy("broken").agg(F.array_join(in_order["text"], "\n").alias("text"), F.max("header").alias("header"))
        records = records.unionByName(whole.where("NOT header").select("text"))
    return records
