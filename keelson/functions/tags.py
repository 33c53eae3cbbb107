"""Expressions over raw tag lists: ``array<struct<Key string, Value string>>``.

Tag lists come straight from resource listings: keys can repeat, differ in
case, be null, and the list itself can be empty or null. All lookups compare
keys and values exactly and, where a key repeats, use its first entry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_tag_value(tags: Column | str, key: str) -> Column:
    """Value of the first entry whose Key equals ``key``; null when there is none."""
    matches = F.filter(_col(tags), lambda e: e["Key"] == F.lit(key))
    return F.get(matches, 0)["Value"]


def has_tag(tags: Column | str, key: str, value: str) -> Column:
    """True when one entry holds both ``key`` and ``value``."""
    return F.coalesce(
        F.exists(_col(tags), lambda e: (e["Key"] == F.lit(key)) & (e["Value"] == F.lit(value))),
        F.lit(False))


def has_key(tags: Column | str, key: str) -> Column:
    return F.coalesce(F.exists(_col(tags), lambda e: e["Key"] == F.lit(key)), F.lit(False))


def has_value(tags: Column | str, value: str) -> Column:
    return F.coalesce(F.exists(_col(tags), lambda e: e["Value"] == F.lit(value)), F.lit(False))


def has_filled_key(tags: Column | str, key: str) -> Column:
    """True when some entry has ``key`` and a non-empty Value."""
    return F.coalesce(
        F.exists(_col(tags), lambda e: (e["Key"] == F.lit(key)) & (F.length(e["Value"]) > 0)),
        F.lit(False))


def first_entries(tags: Column | str) -> Column:
    """The entries that are the first of their Key, in list order; null Keys dropped."""
    t = _col(tags)
    keys = F.transform(t, lambda e: e["Key"])
    return F.filter(
        t, lambda e, i: e["Key"].isNotNull() & (F.array_position(keys, e["Key"]) == i + 1))


def tag_map(tags: Column | str) -> Column:
    """Key-to-value map keeping the first entry per Key (null list gives null)."""
    return F.map_from_entries(first_entries(tags))


def tag_values(tags: Column | str, key: str) -> Column:
    """All Values of entries whose Key equals ``key``, in list order."""
    return F.transform(F.filter(_col(tags), lambda e: e["Key"] == F.lit(key)), lambda e: e["Value"])
