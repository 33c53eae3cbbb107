"""File sinks and readers: Parquet landing, CSV export, delimited text, spooled lines.

Each writer's options are chosen so that what it writes reads back exactly:
CSV keeps null apart from the empty string, keeps leading and trailing
spaces, quotes embedded quotes by doubling them, allows line breaks inside
values and writes timestamps to the microsecond with their UTC offset.
"""

from __future__ import annotations

import os
import shutil
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.sources.csv_text import append_files, csv_records, mounted_path

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
# On read, an unquoted empty field yields the parser's null marker and a
# quoted empty field ("") yields the empty string. Spark turns a field equal
# to the null marker into null, so the marker must differ from the empty
# string: a NUL character, which the writer never produces for an empty field.
CSV_READ_NULL_MARKER = "\u0000"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "lineSep": "\n", "mode": "FAILFAST", "emptyValue": "",
                    "nullValue": CSV_READ_NULL_MARKER}
ROWS_PER_PART = 1_000_000


def parquet_write(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Land ``df`` as Parquet. By default an existing path is an error and is left untouched."""
    df.write.mode(mode).parquet(path)


def parquet_read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _required_columns(spark: SparkSession, file: str) -> set[str]:
    """The top-level columns of a Parquet file that can't hold null."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, spark._jsc.hadoopConfiguration())
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        fields = reader.getFooter().getFileMetaData().getSchema().getFields()
        return {f.getName() for f in fields if f.getRepetition().name() == "REQUIRED"}
    finally:
        reader.close()


def parquet_schema_report(spark: SparkSession, path: str) -> DataFrame:
    """One row per top-level column of a Parquet dataset: position, name, Spark type string, nullability as stored.

    Spark reads every column as nullable, so nullability comes from a file's footer. Like Spark's own schema, it
    is taken from one file of the dataset.
    """
    stored = spark.read.parquet(path)
    files = sorted(stored.inputFiles())
    required = _required_columns(spark, files[0]) if files else set()
    rows = [(i, f.name, f.dataType.simpleString(), f.name not in required) for i, f in enumerate(stored.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def csv_export(df: DataFrame, path: str, num_files: int = 1) -> None:
    """Replace folder ``path`` with exactly ``num_files`` headed CSV files holding ``df``.

    ``repartition`` (not ``coalesce``) sets the file count, so the work that
    produces ``df`` keeps its own parallelism and only the write is narrowed.
    Spark writes no file for a partition without rows; headed files without rows make up for these.
    A single file on a mounted file system is written by many tasks; other stores allow one task per file.
    """
    if num_files < 1:
        raise ValueError("num_files must be at least 1")
    if num_files == 1 and mounted_path(df.sparkSession, path):
        return _write_one_file(df, path, "csv", CSV_OPTIONS)
    df.repartition(num_files).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    written = len(df.sparkSession.read.text(path).inputFiles())
    no_rows = df.sparkSession.createDataFrame([], df.schema).coalesce(1)
    for _ in range(num_files - written):
        no_rows.write.mode("append").options(**CSV_OPTIONS).csv(path)


def _write_one_file(df: DataFrame, path: str, source: str, options: dict[str, str]) -> None:
    """Replace folder ``path`` on a mount with one file of the rows of ``df`` in their order.

    Tasks write parts beside ``path``, then a task per part copies it to its place in the file.
    """
    spark = df.sparkSession
    parts = f"{path.rstrip('/')}-parts-{uuid.uuid4().hex}"
    df.write.format(source).options(**{**options, "header": "false", "maxRecordsPerFile": ROWS_PER_PART}).save(parts)
    no_rows = spark.createDataFrame([], df.schema).coalesce(1)
    no_rows.write.format(source).mode("overwrite").options(**options).save(path)
    folder, parts = mounted_path(spark, path), mounted_path(spark, parts)
    name = next(f for f in os.listdir(folder) if f.startswith("part-"))
    # The file grows under a hidden name, so that readers see it whole; the checksum of its header alone is void.
    os.rename(f"{folder}/{name}", f"{folder}/_{name}")
    if os.path.exists(f"{folder}/.{name}.crc"):
        os.remove(f"{folder}/.{name}.crc")
    append_files(spark, parts, f"{folder}/_{name}")
    os.rename(f"{folder}/_{name}", f"{folder}/{name}")
    shutil.rmtree(parts)


def csv_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`csv_export` with the source schema; large files are read in splits."""
    columns = T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])
    return csv_records(spark, path).select(F.from_csv("text", columns.toDDL(), CSV_READ_OPTIONS).alias("row")).select("row.*")


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        # UTC wall-clock text, independent of the session time zone.
        return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def delimited_lines(df: DataFrame, columns: list[str], sep: str = ",", null_marker: str = "null") -> DataFrame:
    """One ``line`` per row: the values joined by ``sep``, nulls as ``null_marker``.

    The text is not quoted, so a value holding the separator or a line break
    would silently shift fields; such a value fails the job instead.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    texts = []
    for c in columns:
        t = _as_text(F.col(c), types[c])
        bad = t.contains(sep) | t.contains("\n") | t.contains("\r")
        checked = F.when(bad, F.raise_error(F.concat(F.lit(f"value of {c} holds the separator or a line break: "), t)))\
            .otherwise(t)
        texts.append(F.coalesce(checked, F.lit(null_marker)))
    return df.select(F.concat_ws(sep, *texts).alias("line"))


def text_write(lines: DataFrame, path: str) -> None:
    """Replace folder ``path`` with text files of the ``line`` column."""
    lines.select("line").write.mode("overwrite").text(path)


# Texts that a field of each type may hold in a delimited file.
FIELD_PATTERNS = {T.StringType(): r"(?s).*", T.LongType(): r"-?[0-9]+",
                  T.TimestampType(): r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"}


def delimited_read(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   null_marker: str = "null") -> tuple[DataFrame, DataFrame]:
    """Typed rows of unquoted delimited text, and the lines that don't fit, unchanged.

    Lines end at line feeds only and are judged one by one. A line fits if it has one field per column, each
    equal to ``null_marker`` (null) or a text of the column's type: any text, a whole number in the range of
    bigint, or a UTC time ``yyyy-MM-dd HH:mm:ss``. Text keeps its white space, and empty text isn't null.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.split("value", f"\\Q{sep}\\E", -1).alias("fields"))
    values, fits = [], F.size("fields") == len(schema.fields)
    for i, field in enumerate(schema.fields):
        text = F.get("fields", F.lit(i))
        zoned = F.concat(text, F.lit("Z")) if isinstance(field.dataType, T.TimestampType) else text
        typed = F.when((text != null_marker) & text.rlike(f"\\A(?:{FIELD_PATTERNS[field.dataType]})\\z"), zoned.try_cast(field.dataType))
        values.append(typed.alias(field.name))
        fits = fits & ((text == null_marker) | typed.isNotNull())
    return lines.where(fits).select(*values), lines.where(~fits).select("line")


def delimited_import(spark: SparkSession, path: str, schema: T.StructType, landing: str, quarantine: str,
                     sep: str = ",", null_marker: str = "null") -> DataFrame:
    """Land delimited text as Parquet in a new path and its unfit lines as text in ``quarantine``; returns what landed."""
    good, bad = delimited_read(spark, path, schema, sep, null_marker)
    parquet_write(good, landing)
    text_write(bad, quarantine)
    return parquet_read(spark, landing)


def spool_lines(df: DataFrame, line: Column, order_by: list[Column], linesize: int = 1000) -> DataFrame:
    """Caller-built report lines, trailing spaces trimmed, ordered; what is wider than ``linesize`` is wrapped.

    A line break follows each full ``linesize`` characters that have more text after them on their line.
    """
    wrapped = F.regexp_replace(F.rtrim(line), f"([^\\n]{{{linesize}}})(?=[^\\n])", "$1\n")
    return df.select(wrapped.alias("line"), *[o.alias(f"_k{i}") for i, o in enumerate(order_by)]) \
        .orderBy(*[F.col(f"_k{i}") for i in range(len(order_by))], F.col("line"))


def spool_write(lines: DataFrame, path: str) -> None:
    """Write the result of :func:`spool_lines` as one text file in its order, replacing folder ``path``."""
    order = [F.col(c) for c in lines.columns if c != "line"]
    if mounted_path(lines.sparkSession, path):
        return _write_one_file(lines.orderBy(*order, "line").select("line"), path, "text", {})
    lines.repartition(1).sortWithinPartitions(*order, "line").select("line").write.mode("overwrite").text(path)


def land_and_export(df: DataFrame, landing: str, csv_path: str) -> tuple[DataFrame, DataFrame]:
    """Land ``df`` as Parquet in a new path, then export what landed as one headed CSV file.

    Returns a one-row report (row_count, schema, first_row as JSON; null without rows) and the exported
    rows read back. An existing ``landing`` is an error; folder ``csv_path`` is replaced.
    """
    parquet_write(df, landing)
    landed = parquet_read(df.sparkSession, landing)
    first = landed.limit(1).agg(F.first(F.to_json(F.struct(*landed.columns))).alias("first_row"))
    report = landed.agg(F.count(F.lit(1)).alias("row_count")).join(first).select(
        "row_count", F.lit(landed.schema.simpleString()).alias("schema"), "first_row")
    csv_export(landed, csv_path)
    return report, csv_read(df.sparkSession, csv_path, landed.schema)
