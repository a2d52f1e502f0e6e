"""Lake writes: compact and partitioned overwrites, schema merging, guards, manifests and vacuum."""

import glob
import os
import uuid

import pytest
from lakestage.sinks.overwrite import OverlapError, overwrite
from lakestage.sources.files import FileSource


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path / uuid.uuid4().hex[:8])


def data_files(path):
    return [f for f in glob.glob(os.path.join(path, "**", "*"), recursive=True)
            if os.path.isfile(f) and not os.path.basename(f).startswith((".", "_"))]


def test_compact_overwrite_caps_files(spark, folder):
    df = spark.range(1000).repartition(8)
    overwrite(df, folder, max_files=5)
    assert 1 <= len(data_files(folder)) <= 5
    assert spark.read.parquet(folder).count() == 1000


def test_overwrite_replaces_earlier_rows(spark, folder):
    overwrite(spark.range(10), folder)
    overwrite(spark.range(100, 103), folder, max_files=5)
    assert sorted(r.id for r in spark.read.parquet(folder).collect()) == [100, 101, 102]


def test_partitioned_overwrite_removes_missing_partitions(spark, folder):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, p string")
    overwrite(df, folder, partition_by=["p"])
    overwrite(df.where("p = 'b'"), folder, partition_by=["p"])
    assert sorted(os.listdir(folder)) == ["_SUCCESS", "p=b"] or sorted(d for d in os.listdir(folder) if d.startswith("p=")) == ["p=b"]


def test_partition_replace_keeps_other_partitions(spark, folder):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, p string")
    overwrite(df, folder, partition_by=["p"])
    overwrite(spark.createDataFrame([(9, "b")], "id int, p string"), folder, partition_by=["p"], replace="partitions")
    back = sorted(tuple(r) for r in spark.read.parquet(folder).select("id", "p").collect())
    assert back == [(1, "a"), (9, "b")]


def test_partition_values_read_back_with_schema(spark, folder):
    df = spark.createDataFrame([(1, "001"), (2, ""), (3, None)], "id int, p string")
    overwrite(df, folder, partition_by=["p"])
    back = spark.read.schema(df.schema).parquet(folder).select("id", "p")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "001"), (2, None), (3, None)]


def test_merge_schema_keeps_union_of_columns(spark, folder):
    overwrite(spark.createDataFrame([(1, "old")], "id int, a string"), folder)
    overwrite(spark.createDataFrame([(2, "new")], "id int, b string"), folder, merge_schema=True)
    back = spark.read.parquet(folder)
    assert back.columns == ["id", "a", "b"]
    assert [tuple(r) for r in back.collect()] == [(2, None, "new")]


def test_overwrite_of_own_input_is_refused(spark, folder):
    overwrite(spark.range(5), folder)
    with pytest.raises(OverlapError):
        overwrite(spark.read.parquet(folder).where("id > 2"), folder)
    assert spark.read.parquet(folder).count() == 5


def test_csv_round_trip_keeps_null_empty_and_padding(spark, folder):
    # Made-up text values with a null, an empty string, padding and a line break.
    df = spark.createDataFrame([(1, None), (2, ""), (3, " a "), (4, 'say "hi"\nnext')], "id int, s string")
    src = FileSource(f"{folder}/{{}}", "csv")
    overwrite(df, src.path("t"), fmt="csv", options={"header": "true", "nullValue": "\\N", "quoteAll": "true",
                                                      "ignoreLeadingWhiteSpace": "false",
                                                      "ignoreTrailingWhiteSpace": "false", "escape": '"'})
    back = src.scan(spark, "t", schema=df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_delta_branch_reports_missing_connector(spark, folder):
    from lakestage.sinks.delta import delta_available, delta_vacuum

    if delta_available():
        pytest.skip("the Delta connector is installed; its own tests cover it")
    with pytest.raises(RuntimeError):
        delta_vacuum(spark, folder)
