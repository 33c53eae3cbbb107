"""Corpus jobs over a folder's ``documents`` table: each applies one operator to all rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.collocations import collocations
from keelson.llm.exact_dedup import exact_duplicates
from keelson.llm.mixing import mix_sources
from keelson.llm.neighbours import nearest_neighbours
from keelson.llm.packing import pack_documents
from keelson.llm.passage_dedup import remove_repeated_passages
from keelson.llm.quality_model import score_quality
from keelson.llm.quality_rules import apply_quality_rules
from keelson.llm.ranked_search import search_documents
from keelson.llm.sharding import shard_documents
from keelson.llm.shingle_join import similar_documents
from keelson.llm.suffix_dedup import remove_repeated_strings
from keelson.sources.tables import Tables

N_SHARDS = 24
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def default_tokenizer() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_documents(Tables(spark, folder).documents)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without passages of 50 words that an earlier one has."""
    return remove_repeated_passages(Tables(spark, folder).documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without strings of 100 bytes that start earlier too."""
    return remove_repeated_strings(Tables(spark, folder).documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is good, learned from two thirds of the labels."""
    t = Tables(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scores = score_quality(t.documents, t.labels.where(~held_out), metadata_cols=("n_chars",))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Structure counts of every document, and whether the quality rules keep it."""
    t = Tables(spark, folder)
    return apply_quality_rules(t.documents, t.labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with weights 5, 2, 1 takes."""
    return mix_sources(Tables(spark, folder).documents)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1024."""
    return pack_documents(Tables(spark, folder).documents, default_tokenizer(), SEQUENCE_TOKENS, END_OF_DOCUMENT)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards of nearly equal bytes; documents with equal texts share one."""
    placed = shard_documents(Tables(spark, folder).documents, N_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_duplicates(Tables(spark, folder).documents)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 strongest phrases of two to five words that occur a hundred times or more."""
    return collocations(Tables(spark, folder).documents)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    t = Tables(spark, folder)
    return search_documents(t.documents, t.benchmark)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    return nearest_neighbours(Tables(spark, folder).embeddings, "vec_id % 50 = 0")
