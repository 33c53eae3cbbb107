"""Corpus jobs over ``word_lists`` (list_id, source, words)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import words as W
from keelson.sources.tables import Tables

FIRST, SECOND = "the", "of"


def corpus_word_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Per word list, the smallest distance between 'the' and 'of' (-1 when either is absent)."""
    return W.word_min_distance(Tables(spark, folder).word_lists, FIRST, SECOND)


def word_last_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Per word list, the distance between the last 'the' and the last 'of'."""
    return W.word_last_distance(Tables(spark, folder).word_lists, FIRST, SECOND)


def word_pair_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum distance for every word list and every pair of the pair table."""
    t = Tables(spark, folder)
    return W.word_pair_distances(t.word_lists, t.word_pairs)


def word_positions_index(spark: SparkSession, folder: str) -> DataFrame:
    return W.word_positions_index(Tables(spark, folder).word_lists)


def word_cooccurrence_window(spark: SparkSession, folder: str) -> DataFrame:
    return W.word_cooccurrence(Tables(spark, folder).word_lists, k=3)


def word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return W.word_frequencies(Tables(spark, folder).word_lists)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return W.approx_distinct_words(Tables(spark, folder).word_lists)


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    return W.top_words(Tables(spark, folder).word_lists, k=50)


def passage_search(spark: SparkSession, folder: str, words: tuple[str, ...] = ("the", "that", "from")) -> DataFrame:
    """Documents that hold all of several words, each with the shortest passage that holds them."""
    return W.find_passages(Tables(spark, folder).documents, list(words))
