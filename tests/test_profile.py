"""Column profiles against one plain query for each column."""

import os

import pytest

from helpers import duck
from lakestage.plans.profile import fill_structure, profile_table, run_profile_catalog_tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_matches_plain_queries(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    con, profile = duck(root), run_profile_catalog_tables(spark, root).collect()
    names = {r[0] for r in con.execute("select distinct table_name from table_catalog").fetchall()}
    assert {r.table_name for r in profile} == names and len({(r.table_name, r.column_name) for r in profile}) == len(profile)
    for row in profile:
        column = f'"{row.column_name}"'
        blanks = f"count(*) filter (where rtrim({column}, ' ') = '')" if row.data_type == "string" else "0"
        n, nulls, blank, low, high, distinct = con.execute(
            f"select count(*), count(*) - count({column}), {blanks}, min({column})::varchar, max({column})::varchar, count(distinct {column}) from {row.table_name}"
        ).fetchall()[0]
        assert (row.n, row.nulls, row.blanks, row.min_value, row.max_value) == (n, nulls, blank, low, high), row
        assert abs(row.distinct_values - distinct) <= (0 if distinct < 1000 else distinct * 0.05), row


def test_odd_columns(spark):
    df = spark.createDataFrame([(None, {"a": 1}, [2, 1]), ("", None, None), ("  ", {}, [2])], "`a.b` string, m map<string,int>, l array<int>")
    found = {r.column_name: tuple(r)[3:] for r in profile_table(df, "t").collect()}
    assert found["a.b"] == ("string", 3, 1, 2, "", "  ", 2)
    assert found["m"] == ("map<string,int>", 3, 1, 0, None, None, None) and found["l"][4:] == ("[2]", "[2, 1]", 2)
    assert [r.n for r in profile_table(df.limit(0), "t").collect()] == [0, 0, 0]
    catalog = spark.createDataFrame([("d", "t", []), ("d", "u", [])], "domain string, table_name string, estrutura array<string>")
    filled = {r.table_name: r.estrutura for r in fill_structure(catalog, profile_table(df, "t")).collect()}
    assert filled == {"t": ["a.b string", "m map<string,int>", "l array<int>"], "u": []}
