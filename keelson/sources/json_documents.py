"""Whole JSON documents, from text columns or from a folder with one document per file.

A document counts only as a whole: one that is cut off, empty, followed by anything else or no object gives no
rows at all, not even for its readable part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_whole_object(text: Column) -> Column:
    """Whether ``text`` is one JSON object and otherwise only white space; false for null.

    Spark's parser stops after the first value. So the text is parsed once inside a list and once inside an
    object: what follows the first value can close one of them at most.
    """
    in_list = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    in_object = F.from_json(F.concat(F.lit('{"d":'), text, F.lit("}")), "d string", STRICT)
    whole = (F.size(in_list) == 1) & F.get(in_list, F.lit(0)).startswith("{") & in_object["d"].isNotNull()
    # A JSON text, such as "{", reads like the start of an object once it has lost its quotes.
    return F.coalesce(whole & F.ltrim(F.translate(text, "\t\r\n", "   ")).startswith("{"), F.lit(False))


def parse_objects(docs: DataFrame, text_col: str, schema: T.StructType, name: str) -> DataFrame:
    """Add ``name``: the parsed document, null where the text isn't one whole object.

    Missing fields and values of another type than in ``schema`` are null; fields outside the schema are ignored.
    """
    text = F.col(text_col)
    return docs.withColumn(name, F.when(is_whole_object(text), F.from_json(text, schema, STRICT)))


def json_scan(spark: SparkSession, folder: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The documents of ``folder`` as (file, path, document), and the bad files as (path).

    Every file of the folder is in exactly one of the two. Files that aren't UTF-8 are bad too.
    """
    files = spark.read.format("binaryFile").load(folder)
    text = F.col("content").cast("string")
    read = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), F.input_file_name().alias("path"),
                        F.when(F.is_valid_utf8(text), text).alias("text"))
    good = parse_objects(read, "text", schema, "document").where("document is not null").drop("text")
    # Spark's readers leave empty files out, but its listing has them.
    listed = spark.createDataFrame([(path,) for path in files.inputFiles()], "path string")
    return good, listed.join(good.select("path"), "path", "left_anti")
