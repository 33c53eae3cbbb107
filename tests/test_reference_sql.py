"""Each job with a reference SQL statement returns exactly the statement's rows, at sf0.01 and on
the small copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

import os

from keelson.plans import backups, extracts, fleet, images, reference_sql, reference_sql_names, streams, words
from tests.conftest import data_root, duck, duck_rows, norm_rows, spark_rows

MODULES = [words, backups, fleet, images, extracts, streams]


def job(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, tables, name):
    folder = os.path.join(data_root(), tables)
    got = norm_rows(spark_rows(job(name)(spark, folder)))
    want = norm_rows(duck_rows(duck(folder), reference_sql(name)))
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference {len(want)}"
    if got != want:
        missing = [r for r in want if r not in set(got)][:3]
        extra = [r for r in got if r not in set(want)][:3]
        pytest.fail(f"{name}: rows differ; missing {missing}; extra {extra}")
