"""Nested lists as flat rows against plain Python, and folders of good and bad JSON documents."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.sources.json_documents import is_whole_object, json_scan
from keelson.sources.nested import flatten_nested

SCHEMA = "id int, a struct<b:array<struct<c:array<array<struct<x:string,y:struct<z:int>>>>,m:map<string,int>>>>, `keep id` int"
LEAF = [("p", (1,)), None, ("q", None), ("p", (1,))]
ROWS = [(1, ([([LEAF, None, []], {"k": 1}), None, (None, {}), ([[], LEAF[:1]], None)],), 0), (2, (None,), 0), (3, None, 0), (4, ([],), 0)]
ROWS.append(ROWS[0])


def test_every_list_of_a_path_is_opened_with_its_positions(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    want = []
    for i, a, _ in ROWS:
        for n, b in enumerate((a[0] if a else None) or []):
            for k, c in enumerate((b[0] if b else None) or []):
                for j, leaf in enumerate(c or []):
                    want.append((i, [n, k, j], leaf and leaf[0], leaf and leaf[1] and leaf[1][0]))
    got = flatten_nested(df, "a.b[].c[][]", {"x": "x", "deep": "y.z"}, {"id": F.col("id")})
    assert got.columns == ["id", "positions", "x", "deep"]
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, want))
    entries = flatten_nested(df.where("id = 1").limit(1), "a.b[].m[]", {"name": "key", "value": "value"})
    assert [tuple(r) for r in entries.collect()] == [([0, 0], "k", 1)]


def test_lists_of_plain_values(spark):
    df = spark.createDataFrame([(["u", None],)], "tags array<string>")
    assert [tuple(r) for r in flatten_nested(df, "tags[]", {"tag": ""}).collect()] == [([0], "u"), ([1], None)]


@pytest.mark.parametrize("path, fields", [("a.b", {}), ("a.nothing[]", {}), ("id[]", {}), ("a.b[]", {"x": "nothing"})])
def test_wrong_paths_are_refused(spark, path, fields):
    with pytest.raises(ValueError):
        flatten_nested(spark.createDataFrame(ROWS, SCHEMA), path, fields)


# Deliberately broken and odd documents, made up for the test.
GOOD = ['{"a":"1"}', ' \n{"a": 5,\n "other": [1]}\n\n', "{}", '{"a":{"b":1}}', '{"a":null}', '{"a":"}]"}']
BAD = ["", "  ", "null", "1", '"{"', "[1]", '{"a":"1"', '{"a":1} x', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}]', '{"a":1}}', "{'a':1}",
       '{"a":01}', '{"a":NaN}', '{"a":1}, "b": {"c":2}', '{"a":1}] [']


def test_only_whole_objects_count(spark):
    df = spark.createDataFrame([(t,) for t in [*GOOD, *BAD, None]], "text string")
    assert [r[0] for r in df.select(is_whole_object(F.col("text"))).collect()] == [True] * len(GOOD) + [False] * (len(BAD) + 1)


def test_folder_with_good_cut_off_and_empty_files(spark, scratch_dir):
    names = {f"{i} é.json": text.encode() for i, text in enumerate(GOOD + BAD)} | {"not utf-8": b'{"a":"\xff"}'}
    for name, data in names.items():
        with open(os.path.join(scratch_dir, name), "wb") as file:
            file.write(data)
    good, bad = json_scan(spark, scratch_dir, T.StructType([T.StructField("a", T.StringType())]))
    got = {r["file"]: r["document"]["a"] for r in good.collect()}
    assert got.keys() == {f"{i} é.json" for i in range(len(GOOD))}
    for i, text in enumerate(GOOD):
        value = json.loads(text).get("a")
        assert got[f"{i} é.json"] == (value if value is None or isinstance(value, str) else json.dumps(value, separators=(",", ":")))
    assert bad.count() == len(BAD) + 1 and good.select("path").intersect(bad.select("path")).isEmpty()
