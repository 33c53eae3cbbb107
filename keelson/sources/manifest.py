"""Image manifest documents: JSON text listing each account's latest image per region.

``{"Accounts": [{"AccountNumber", "AccountName", "Regions": [{"RegionName", "LatestAmiId"}]}]}``

Documents are parsed with a declared schema. A document whose body is null or
does not parse as a whole is set aside in a quarantine table rather than
yielding partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REGION = T.StructType([T.StructField("RegionName", T.StringType()),
                       T.StructField("LatestAmiId", T.StringType())])
ACCOUNT = T.StructType([T.StructField("AccountNumber", T.StringType()),
                        T.StructField("AccountName", T.StringType()),
                        T.StructField("Regions", T.ArrayType(REGION))])
MANIFEST_SCHEMA = T.StructType([T.StructField("Accounts", T.ArrayType(ACCOUNT)),
                                T.StructField("_corrupt_record", T.StringType())])


def parse_manifests(docs: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``m`` (the parsed document) and ``parseable`` to each document row."""
    parsed = F.from_json(F.col(body_col), MANIFEST_SCHEMA,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    out = docs.withColumn("m", parsed)
    return out.withColumn("parseable", F.col("m").isNotNull() & F.col("m._corrupt_record").isNull())


def quarantine(parsed: DataFrame) -> DataFrame:
    """Documents that yield no rows because the body is null or malformed."""
    return parsed.where(~F.col("parseable")).select(
        "doc_id", F.when(F.col("body").isNull(), "null body").otherwise("unparseable").alias("reason"))


def account_rows(parsed: DataFrame) -> DataFrame:
    """One row per Accounts element of a parseable document, with its position."""
    return (parsed.where(F.col("parseable"))
            .select("doc_id", "fetched_at", F.posexplode("m.Accounts").alias("account_pos", "a"))
            .select("doc_id", "fetched_at", F.col("account_pos").cast("int"),
                    F.col("a.AccountNumber").alias("account_number"),
                    F.col("a.AccountName").alias("account_name"), F.col("a.Regions").alias("regions")))


def manifest_rows(parsed: DataFrame) -> DataFrame:
    """One row per Regions element of every parseable document."""
    return (account_rows(parsed)
            .select("doc_id", "fetched_at", "account_pos", "account_number", "account_name",
                    F.posexplode("regions").alias("region_pos", "r"))
            .select("doc_id", "fetched_at", "account_pos", F.col("region_pos").cast("int"), "account_number",
                    "account_name", F.col("r.RegionName").alias("region_name"),
                    F.col("r.LatestAmiId").alias("latest_image_id")))


def manifest_ingest(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flat manifest rows and the quarantined documents."""
    parsed = parse_manifests(docs)
    return manifest_rows(parsed), quarantine(parsed)
