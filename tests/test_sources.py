"""Sources: path templates, exact CSV options, lookup documents, lake zones and JDBC settings."""

import json
import os

import pytest

from lakestage.sources.files import FileSource, table_path
from lakestage.sources.jdbc import JdbcSource
from lakestage.sources.lake import LakeZone, view_name
from lakestage.sources.lookup import read_lookup_document


def test_path_templates():
    assert table_path("s3a://lake/raw/{}", "gl_totals") == "s3a://lake/raw/gl_totals"
    assert table_path("/data/{table}.parquet", "units") == "/data/units.parquet"
    assert table_path("/data/zone", "units") == "/data/zone/units"


def test_hyphenated_names_become_underscores():
    assert view_name("receivable-items") == "receivable_items"


def test_jdbc_names_and_split_arguments(spark):
    source = JdbcSource("jdbc:none://nowhere", schema="erp")
    assert source.qualified("gl_totals") == "erp.gl_totals"
    with pytest.raises(ValueError):
        source.extract(spark, "gl_totals", partition_column="id")


def test_lookup_document_is_read_by_field_name(spark, tmp_path):
    path = str(tmp_path / "units.json")
    # A made-up lookup document with fields in an unusual order and a trailing space kept.
    doc = {"val_map2": [{"mnm": "AAA", "txt": "ONE ", "code": 1}, {"txt": "TWO", "code": 3415, "mnm": "DOM"}]}
    with open(path, "w") as fh:
        fh.write(json.dumps(doc, indent=2))
    rows = sorted(tuple(r) for r in read_lookup_document(spark, path).collect())
    assert rows == [(1, "ONE ", "AAA"), (3415, "TWO", "DOM")]


def test_zone_query_by_underscore_name(spark, tmp_path):
    zone = LakeZone(str(tmp_path / "zone"))
    spark.createDataFrame([("C1", None), ("C1", "2025-01-01"), ("C2", None)], "bukrs string, augdt string") \
        .write.parquet(zone.path("receivable-items"))
    got = sorted(tuple(r) for r in zone.query(
        spark, "receivable-items", "select bukrs, count(*) as n from receivable_items group by bukrs").collect())
    assert got == [("C1", 2), ("C2", 1)]
    assert os.path.isdir(zone.path("receivable-items"))


def test_file_source_reads_with_declared_schema(spark, tmp_path):
    src = FileSource(str(tmp_path / "{}"), "json")
    spark.createDataFrame([(1, "007")], "id bigint, code string").write.json(src.path("t"))
    back = src.scan(spark, "t", schema=spark.createDataFrame([], "code string, id bigint").schema)
    assert back.columns == ["code", "id"] and back.first().code == "007"
    assert src.exists(spark, "t") and not src.exists(spark, "missing")


def test_jdbc_identifiers_are_quoted_by_dialect(spark):
    assert JdbcSource("jdbc:postgresql://h/db").quote(spark, "a b") == '"a b"'
    assert JdbcSource("jdbc:mysql://h/db").quote(spark, "a b") == "`a b`"
