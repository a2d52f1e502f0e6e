"""Staging keys: constant, single-column and composite forms, and the unambiguous JSON key."""

from pyspark.sql import functions as F

from lakestage.operators.keys import with_json_key, with_staging_key


def test_no_key_gives_integer_one(spark):
    df = spark.createDataFrame([("a",), ("b",)], "x string")
    out = with_staging_key(df, [])
    assert out.columns == ["ID_stg", "x"]
    assert out.schema["ID_stg"].dataType.simpleString() == "int"
    assert [r.ID_stg for r in out.collect()] == [1, 1]


def test_absent_key_list_counts_as_empty(spark):
    df = spark.createDataFrame([("a",)], "x string")
    assert with_staging_key(df, None).first().ID_stg == 1


def test_single_key_keeps_type(spark):
    df = spark.createDataFrame([(7, "a")], "k bigint, x string")
    out = with_staging_key(df, ["k"])
    assert out.schema["ID_stg"].dataType.simpleString() == "bigint"
    assert out.first().ID_stg == 7


def test_single_key_matches_case_insensitively(spark):
    df = spark.createDataFrame([("001",)], "SAKNR string")
    assert with_staging_key(df, ["saknr"]).first().ID_stg == "001"


def test_composite_key_concatenates_without_separator(spark):
    df = spark.createDataFrame([("001", "A", 2025, 1)], "a string, b string, y int, n int")
    assert with_staging_key(df, ["a", "b", "y", "n"]).first().ID_stg == "001A20251"


def test_composite_key_collides_and_null_part_gives_null(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3"), ("a", None)], "a string, b string")
    keys = [r.ID_stg for r in with_staging_key(df, ["a", "b"]).collect()]
    assert keys == ["123", "123", None]


def test_padding_is_kept(spark):
    df = spark.createDataFrame([(" C1", "0042 ")], "a string, b string")
    assert with_staging_key(df, ["a", "b"]).first().ID_stg == " C10042 "


def test_json_key_separates_colliding_tuples(spark):
    df = spark.createDataFrame([("1", "23", 5), ("12", "3", 5), ("a", None, None), ('q"', "x", 1)],
                               "a string, b string, n int")
    keys = [r.json_key for r in with_json_key(df, ["a", "b", "n"]).collect()]
    assert keys == ['["1","23",5]', '["12","3",5]', '["a",null,null]', '["q\\"","x",1]']
    assert len(set(keys)) == 4


def test_missing_key_column_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "a int")
    try:
        with_staging_key(df, ["nope"])
    except ValueError as e:
        assert "nope" in str(e)
    else:
        raise AssertionError("expected an error")


def test_key_is_first_and_rows_unchanged(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x")], "k int, v string")
    out = with_staging_key(df, ["k"])
    assert out.drop("ID_stg").exceptAll(df).count() == 0 and out.count() == 2
    assert out.select(F.col("ID_stg")).distinct().count() == 1
