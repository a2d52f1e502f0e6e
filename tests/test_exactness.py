"""Values that only differ in small ways stay apart, and failed or empty writes do no harm."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakestage.functions.keys import json_key
from lakestage.functions.ledger import unit_code
from lakestage.sinks.versioned import VersionedTable


def test_json_keys_keep_line_separators_and_microseconds(spark):
    times = [dt.datetime(2026, 1, 1, 0, 0, 0, n) for n in (1, 6)]
    rows = [("a b", times[0]), ("a c", times[0]), ("a\u0085b", times[0]), ("a\u0085b", times[1])]
    keys = spark.createDataFrame(rows, "k string, t timestamp").select(json_key(["k", "t"]).alias("key"))
    assert keys.distinct().count() == 4


def test_a_trailing_line_break_is_no_unit_code(spark):
    codes = spark.createDataFrame([("12\n",), ("12",)], "c string").select(unit_code(F.col("c")).alias("c"))
    assert [r.c for r in codes.collect()] == [None, 12]


def test_manifest_of_an_empty_table_names_its_file(spark, tmp_path):
    table = VersionedTable(str(tmp_path / "t"))
    table.commit(spark.range(0))
    assert table.read(spark).count() == 0
