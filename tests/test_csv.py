"""CSV dialects: lossless quoted round trips, feeds, gzip and the bulk loader."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.sql import types as T
from wharf.plans.loads import load_file
from wharf.sources import staging

EDGE = [None, "", "null", 'a"b', "a,b", "back\\slash", "tail\\", " outer ", "x\ny", "x\r\ny", "007", "Zoë ü"]


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


def edge_frame(spark):
    rows = [(str(i), v, v) for i, v in enumerate(EDGE)]
    return spark.createDataFrame(rows, "k string, a string, b string").repartition(3)


def part_files(path):
    return [os.path.join(path, f) for f in sorted(os.listdir(path)) if f.startswith("part-")]


SCHEMA = T.StructType(
    [
        T.StructField("RunID", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("at", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("memo", T.StringType()),
    ]
)


def test_malformed_line_fails_the_load_and_keeps_the_table(spark):
    root = scratch()
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "ab"])
    for name, lines in (("good", ['"a","b"', '"1","x"']), ("short", ['"a","b"', '"2"']), ("long", ['"a","b"', '"2","y","z"'])):
        spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{root}/{name}")
    load_file(spark, f"{root}/good", schema, f"{root}/table")
    for name in ("short", "long"):
        with pytest.raises(Exception):
            load_file(spark, f"{root}/{name}", schema, f"{root}/table")
    assert [tuple(r) for r in staging.read_table(spark, f"{root}/table").collect()] == [("1", "x")]
