"""Secret scan with a random forest that removes false positives.

A candidate is a long run of key-like characters with a digit in it, or any value that is assigned to a
name such as ``password``. Most are no secrets, but numbers, addresses or checksums, so a random forest trained on labelled findings decides. It sees the length of
the candidate, how its characters change between kinds, how much of it consists of dictionary words,
the path of the text and the neighbouring words. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.session import cut_lineage

SECRET_WORDS = r"(?i)key|token|secret|passw|passphrase|pwd|auth|credential"
# What follows a secret word and = or : up to the closing quote or, without quotes, the next space. The
# first look back is a quick one that rules out most places.
ASSIGNED = (r"(?<=[=:>][\x20\t]{0,8}[\"']?)(?<=(?:" + SECRET_WORDS + r")[\w-]{0,32}[\"']?[\x20\t]{0,8}[=:]{1,3}>?[\x20\t]{0,8}[\"']?)"
            r"(?!(?<=[=:])[=:>])(?:(?<=\")[^\"\r\n]++|(?<=')[^'\r\n]++|(?<![\"'])[^\s\"']\S*+)")
# A whole run of key-like characters, 16 or more and one of them a digit. It ends before an assignment.
ASSIGNMENT = "(?:" + SECRET_WORDS + r")[\w-]{0,32}=++[^\s=]"
KEY_LIKE = (r"(?<![A-Za-z0-9+/_=.-])(?=[A-Za-z+/_=.-]*+[0-9])(?=[A-Za-z0-9+/_=.-]{16})(?:"
            r"[A-Za-z0-9+/_=.-]{16,}?(?=" + ASSIGNMENT + r")|(?![A-Za-z0-9+/_=.-]*?" + ASSIGNMENT + r")[A-Za-z0-9+/_=.-]{16,}+)")
CANDIDATE = f"{ASSIGNED}|{KEY_LIKE}"
CONTEXT_CHARS = 200  # how far from a candidate its neighbouring words are looked for
HARMLESS_WORDS = r"(?i)commit|sha|md5|hash|digest|checksum|revision|example|sample|test|id$"
DICTIONARY_SHARE = 2e-6  # the share of all words from which on a run of letters counts as a word
WORD_BUCKETS = 16
TREES, DEPTH, SEED = 40, 8, 11
FEATURES = ["length", "runs", "kinds_digit", "kinds_upper", "distinct_chars", "vowel_changes", "covered", "path_depth",
            "path_harmless", "secret_before", "harmless_before", "assigned", "quoted", "bucket_before", "bucket_after"]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """(id, place, value, before, after, path) of every candidate; ``place`` counts those of a text from 0.

    Whole texts are searched. Null texts have no candidates and a null path is an empty one.
    """
    text = docs.where(F.col(text_col).rlike(CANDIDATE)).select(
        F.col(id_col).alias("id"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"),
        F.regexp_extract_all(F.col(text_col), F.lit(CANDIDATE), F.lit(0)).alias("values"),
        F.split(F.col(text_col), CANDIDATE).alias("gaps"))
    before = F.transform("gaps", lambda g: F.right(g, F.lit(CONTEXT_CHARS)))
    after = F.slice(F.transform("gaps", lambda g: F.left(g, F.lit(CONTEXT_CHARS))), 2, F.size("values"))
    found = text.select("id", "path", F.posexplode(F.arrays_zip(
        F.col("values").alias("value"), F.slice(before, 1, F.size("values")).alias("before"), after.alias("after"))).alias("place", "f"))
    return found.select("id", "path", "place", F.col("f.value"), F.col("f.before"), F.col("f.after"))


def dictionary(docs: DataFrame, text_col: str = "text", min_share: float = DICTIONARY_SHARE) -> DataFrame:
    """Words of three or more letters that make up ``min_share`` of all such words and stand there more than once.

    A share means the same in a corpus of any size, where a fixed count would let in ever more letter runs.
    """
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(text_col), F.lit("[a-z]{3,}"), F.lit(0))).alias("run"))
    counts = cut_lineage(words.groupBy("run").count())
    total = counts.agg(F.sum("count").alias("total"))
    return counts.join(total, (F.col("count") > 1) & (F.col("count") >= F.col("total") * min_share)).select("run")


def describe(candidates: DataFrame, common: DataFrame) -> DataFrame:
    """Add the FEATURES of each candidate; ``common`` (run) is the dictionary."""
    value, size = F.col("value"), F.length("value")
    runs = candidates.select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))).alias("run"))
    covered = runs.distinct().join(common, "run").groupBy("value").agg(F.sum(F.length("run")).alias("known"))
    nearest = F.regexp_extract("before", r"(\w+\W+)?\w+\W*$", 0)

    def bucket(word: Column) -> Column:
        return F.pmod(F.xxhash64(F.lower(word)), F.lit(WORD_BUCKETS))

    values = {
        "length": size, "runs": F.length(F.regexp_replace(value, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", "x")) / size,
        "kinds_digit": F.regexp_count(value, F.lit("[0-9]")) / size, "kinds_upper": F.regexp_count(value, F.lit("[A-Z]")) / size,
        "distinct_chars": F.size(F.array_distinct(F.split(value, ""))), "vowel_changes": F.regexp_count(F.lower(value), F.lit("[aeiou][^aeiou0-9]")) / size,
        "covered": F.coalesce(F.col("known"), F.lit(0)) / size, "path_depth": F.size(F.split("path", "/")),
        "path_harmless": F.col("path").rlike(HARMLESS_WORDS), "secret_before": nearest.rlike(SECRET_WORDS),
        "harmless_before": nearest.rlike(HARMLESS_WORDS), "assigned": F.col("before").rlike("[=:]\\W*$"),
        "quoted": F.col("before").rlike("[\"']$"), "bucket_before": bucket(F.regexp_extract("before", r"(\w+)\W*$", 1)),
        "bucket_after": bucket(F.regexp_extract("after", r"^\W*(\w+)", 1))}
    return candidates.join(covered, "value", "left").withColumns({k: v.cast("double") for k, v in values.items()}).drop("known")


def train_forest(described: DataFrame, labelled: DataFrame) -> PipelineModel:
    """Forest for described candidates, from findings ``labelled`` (id, place, is_secret 0 or 1)."""
    known = described.join(labelled.where("is_secret in (0, 1)"), ["id", "place"])
    forest = RandomForestClassifier(labelCol="is_secret", featuresCol="features", numTrees=TREES, maxDepth=DEPTH, seed=SEED)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(known)


def scan_secrets(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str = "source", labelled_docs: DataFrame | None = None) -> DataFrame:
    """Per candidate in ``docs``: id, ``place``, ``value``, ``score`` and ``is_secret`` (a score of 0.5 or more).

    ``labelled`` (id, place, is_secret) are findings that someone has judged, in ``labelled_docs`` or, without
    these, in ``docs`` itself. Without any findings, every candidate is reported with a null score. Repeated rows
    are scanned and reported once each.
    """
    common = dictionary(docs, text_col)

    def described(texts: DataFrame) -> DataFrame:
        return cut_lineage(describe(cut_lineage(find_candidates(texts, id_col, text_col, path_col)), common))

    found = described(docs)
    if labelled.isEmpty():
        scored = found.withColumn("score", F.lit(None).cast("double"))
    else:
        forest = train_forest(found if labelled_docs is None else described(labelled_docs), labelled)
        scored = forest.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.select(F.col("id").alias(id_col), "place", "value", "score", F.coalesce(F.col("score") >= 0.5, F.lit(True)).alias("is_secret"))
