"""Relational extracts over JDBC: SQL text or whole tables, read in parallel.

The database runs the caller's SQL; Spark wraps it as a derived table, so
filters and projections Spark adds are pushed into the same statement. A
parallel read first asks the database for the split column's bounds, then
gives each of N readers one stride of that range. Spark's partitioned JDBC
reader puts the open ends (and nulls of the split column) into the first and
last readers, so bounds shape the work but can never drop or repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_FETCHSIZE = 10_000


def strip_sql_text(sql: str) -> str:
    """SQL text without comments (hints stay), surrounding blanks or trailing semicolons.

    A statement read from a file often ends in ``;`` or a comment; neither is
    allowed inside the derived table the statement becomes. Quoted text is
    kept as it is.
    """
    out: list[str] = []
    i, n = 0, len(sql)
    quote: str | None = None
    while i < n:
        ch = sql[i]
        if quote:
            out.append(ch)
            if ch == quote:
                quote = None
            i += 1
        elif ch in ("'", '"'):
            quote = ch
            out.append(ch)
            i += 1
        elif sql.startswith("--", i):
            j = sql.find("\n", i)
            i = n if j < 0 else j
        elif sql.startswith("/*", i) and not sql.startswith("/*+", i):
            j = sql.find("*/", i + 2)
            out.append(" ")
            i = n if j < 0 else j + 2
        else:
            out.append(ch)
            i += 1
    text = "".join(out).strip()
    while text.endswith(";"):
        text = text[:-1].rstrip()
    return text


def as_derived_table(sql: str, alias: str = "q") -> str:
    return f"({strip_sql_text(sql)}\n) {alias}"


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None):
    r = spark.read.format("jdbc").option("url", url).option("fetchsize", str(DEFAULT_FETCHSIZE))
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r


def jdbc_query_scan(spark: SparkSession, url: str, sql: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """The result of arbitrary SQL text as a DataFrame (one reader)."""
    return _reader(spark, url, properties).option("dbtable", as_derived_table(sql)).load()


def split_bounds(spark: SparkSession, url: str, source: str, split_by: str,
                 properties: dict[str, str] | None = None) -> tuple[object, object]:
    """(min, max) of ``split_by`` over ``source`` (a table name or SQL text), computed by the database."""
    src = source if _is_table_name(source) else as_derived_table(source, "s")
    bounds_sql = f"SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM {src}"
    row = _reader(spark, url, properties).option("dbtable", f"({bounds_sql}) b").load().first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def _is_table_name(source: str) -> bool:
    s = source.strip()
    return bool(s) and all(ch.isalnum() or ch in "_.$\"" for ch in s)


def partition_options(split_by: str, num_readers: int, lo, hi) -> dict[str, str]:
    """Options of Spark's partitioned JDBC reader for ``num_readers`` strides over [lo, hi]."""
    lower, upper = _bound_text(lo), _bound_text(hi)
    if lower == upper:
        return {}
    return {"partitionColumn": split_by, "lowerBound": lower, "upperBound": upper,
            "numPartitions": str(num_readers)}


def _bound_text(v) -> str:
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return str(int(v)) if not isinstance(v, str) else v


def jdbc_parallel_scan(spark: SparkSession, url: str, source: str, split_by: str | None = None,
                       num_readers: int = 1, bounds: tuple | None = None,
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table or SQL text with ``num_readers`` parallel readers split on ``split_by``.

    ``bounds`` may be supplied; otherwise they are computed first. An empty
    source (null bounds) or a constant split column is read by one reader.
    """
    if num_readers < 1:
        raise ValueError("num_readers must be at least 1")
    if num_readers > 1 and not split_by:
        raise ValueError("a split column is required for more than one reader")
    table = source if _is_table_name(source) else as_derived_table(source)
    reader = _reader(spark, url, properties).option("dbtable", table)
    if num_readers > 1:
        lo, hi = bounds if bounds is not None else split_bounds(spark, url, source, split_by, properties)
        if lo is not None and hi is not None:
            for k, v in partition_options(split_by, num_readers, lo, hi).items():
                reader = reader.option(k, v)
    return reader.load()


def jdbc_table_import(spark: SparkSession, url: str, table: str, path: str, split_by: str | None = None,
                      num_readers: int = 1, properties: dict[str, str] | None = None) -> None:
    """Replace folder ``path`` with the whole table as Parquet, read by parallel readers."""
    df = jdbc_parallel_scan(spark, url, table, split_by, num_readers, properties=properties)
    df.write.mode("overwrite").parquet(path)


def dates_as_dates(df: DataFrame, date_columns: list[str]) -> DataFrame:
    """Turn timestamp columns that hold calendar dates into ``date`` (their UTC date)."""
    from keelson.functions.timefn import utc_date
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df
    for c in date_columns:
        if isinstance(types[c], (T.TimestampType, T.TimestampNTZType)):
            value = utc_date(F.col(c)) if isinstance(types[c], T.TimestampType) else F.to_date(F.col(c))
            out = out.withColumn(c, value)
    return out
