"""Backup naming and region rules of the fleet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.functions.timefn import yyyymmdd

# The two backup regions; each is the other's copy target. Servers in any
# other region (or with no region) are backed up in the first one.
PRIMARY_REGION = "us-east-1"
SECONDARY_REGION = "us-west-2"
BACKUP_REGIONS = (PRIMARY_REGION, SECONDARY_REGION)

# Marker between a server name and the date in daily snapshot names.
SAVE_MARKER = "-save-"

# Snapshot states that mean a snapshot is ready, per kind.
READY_STATE = {"db": "available", "volume": "completed"}


def source_region(region: Column) -> Column:
    return F.when(region == F.lit(SECONDARY_REGION), F.lit(SECONDARY_REGION)).otherwise(F.lit(PRIMARY_REGION))


def target_region(region: Column) -> Column:
    return F.when(region == F.lit(SECONDARY_REGION), F.lit(PRIMARY_REGION)).otherwise(F.lit(SECONDARY_REGION))


def daily_name(instance_name: Column, day: dt.date) -> Column:
    """``<instance>-save-<yyyyMMdd>``, the name of a server's snapshot of ``day``."""
    return F.concat(instance_name, F.lit(SAVE_MARKER + yyyymmdd(day)))


def owner_of_dated_name(name: Column) -> Column:
    """The server of a name shaped ``<server>-save-<8 digits>``; null otherwise."""
    pattern = r"(?s)^(.*)-save-([0-9]{8})\z"
    return F.when(name.rlike(pattern), F.regexp_extract(name, pattern, 1))


def owner_before_last_marker(name: Column) -> Column:
    """Text before the last ``-save-`` of a name; null when the marker is absent."""
    return F.when(name.contains(SAVE_MARKER), F.regexp_extract(name, r"(?s)^(.*)-save-", 1))


def marker_prefixes(name: Column) -> Column:
    """Every text that precedes some ``-save-`` in ``name``.

    A name starts with ``<server>-save-`` exactly when ``<server>`` is one of
    these, so a literal prefix match becomes an equi-join on this array's
    elements. Names usually hold the marker once, so the array is short.
    """
    # The last '-' may begin the next marker, as in 'a-save-save-20261201'.
    marker = SAVE_MARKER[:-1]
    parts = F.split(name, f"{marker}(?=-)", -1)
    n = F.size(parts)
    prefixes = F.transform(F.sequence(F.lit(1), n - 1),
                           lambda k: F.array_join(F.slice(parts, 1, k), marker))
    return F.when(name.isNotNull() & (n > 1), prefixes).otherwise(F.array().cast("array<string>"))


def is_ready(kind: Column, state: Column) -> Column:
    return ((kind == F.lit("db")) & (state == F.lit(READY_STATE["db"]))) | (
        (kind == F.lit("volume")) & (state == F.lit(READY_STATE["volume"])))
