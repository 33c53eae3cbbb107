"""Lists inside rows as flat rows, whatever their depth."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _field(value: Column | None, dtype: T.DataType, name: str, path: str) -> tuple[Column, T.DataType]:
    if not isinstance(dtype, T.StructType) or name not in dtype.fieldNames():
        raise ValueError(f"{path}: no field {name} in {dtype.simpleString()}")
    return F.col(f"`{name}`") if value is None else value.getField(name), dtype[name].dataType


def flatten_nested(df: DataFrame, path: str, fields: dict[str, str], keep: dict[str, Column] | None = None) -> DataFrame:
    """One row per element of the innermost list of ``path``: the ``keep`` columns, ``positions`` and ``fields``.

    A path names fields, with ``[]`` after each list to open: ``Accounts[].Regions[]``. The entries of a map are opened
    the same way, as pairs of ``key`` and ``value``. ``fields`` maps new column names to fields of the element, such
    as ``zone.name``; an empty text is the element itself. ``positions`` has the element's place in each list of the
    path, from 0, outermost first.

    A null or empty list gives no rows. It still counts in the positions of the list around it. A null element of
    the innermost list gives a row with null fields. Repeated rows and elements stay repeated.
    """
    if "[]" not in path or path.split("[]")[-1]:
        raise ValueError(f"{path}: a path ends with a list to open, such as tags[]")
    keep = keep or {}
    steps = re.findall(r"[^.\[\]]+|\[\]", path)
    rows, value, dtype = df, None, df.schema
    kept = [c.alias(f"keep {name}") for name, c in keep.items()]
    places: list[str] = []
    for step in steps:
        if step != "[]":
            value, dtype = _field(value, dtype, step, path)
            continue
        if isinstance(dtype, T.MapType):
            value = F.map_entries(value)
            dtype = T.ArrayType(T.StructType([T.StructField("key", dtype.keyType), T.StructField("value", dtype.valueType)]))
        if not isinstance(dtype, T.ArrayType):
            raise ValueError(f"{path}: {dtype.simpleString()} is not a list")
        place = f"place {len(places)}"
        rows = rows.select(*kept, *places, F.posexplode(value).alias(place, "element"))
        places.append(place)
        kept = [F.col(f"`keep {name}`") for name in keep]
        value, dtype = F.col("element"), dtype.elementType
    out = []
    for name, inner in fields.items():
        at, at_type = value, dtype
        for step in filter(None, inner.split(".")):
            at, at_type = _field(at, at_type, step, inner)
        out.append(at.alias(name))
    return rows.select(*[F.col(f"`keep {name}`").alias(name) for name in keep],
                       F.array(*places).cast("array<int>").alias("positions"), *out)
