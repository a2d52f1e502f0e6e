"""What the columns of the catalog's tables hold: types, nulls, blanks, value ranges and distinct values.

A table is read once. Every figure of every column is part of one aggregate, whose partial results
merge, so only one row for each task is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from lakestage.functions.columns import qcol
from lakestage.plans.catalog import entries
from lakestage.plans.tables import load

#: Distinct values are counted exactly up to two to this power, and within about one per cent beyond.
LOG_ENTRIES = 14


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row for each column of ``df``.

    ``min_value`` and ``max_value`` are given as text, null for columns without values; texts are ordered
    by code point. Maps have no order, so they get neither those nor a number of distinct values.
    """
    columns = []
    for position, field in enumerate(df.schema.fields, 1):
        column, nothing = qcol(field.name), F.lit(None)
        is_map = isinstance(field.dataType, MapType)
        blank = F.trim(column) == "" if isinstance(field.dataType, StringType) else F.lit(False)
        # A hash stands for the value: sketches pass over empty text.
        distinct = nothing if is_map else F.theta_sketch_estimate(F.theta_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), LOG_ENTRIES))
        columns.append(F.struct(
            F.lit(field.name).alias("column_name"), F.lit(position).alias("position"), F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count(F.lit(1)).alias("n"), F.count(F.when(column.isNull(), 1)).alias("nulls"), F.count(F.when(blank, 1)).alias("blanks"),
            (nothing if is_map else F.min(column)).cast("string").alias("min_value"),
            (nothing if is_map else F.max(column)).cast("string").alias("max_value"),
            distinct.cast("bigint").alias("distinct_values"),
        ))
    return df.agg(F.array(*columns).alias("columns")).select(F.lit(table_name).alias("table_name"), F.inline("columns"))


def profile_catalog_tables(catalog: DataFrame, read: Callable[[str], DataFrame]) -> DataFrame:
    """The profile of every table the catalog names, each once."""
    names = sorted({e.table_name for e in entries(catalog)})
    return reduce(DataFrame.unionByName, [profile_table(read(name), name) for name in names])


def fill_structure(catalog: DataFrame, profile: DataFrame) -> DataFrame:
    """The catalog with each table's columns in ``estrutura``, as ``name type`` in their order."""
    described = F.struct("position", F.concat_ws(" ", "column_name", "data_type").alias("text"))
    listed = profile.groupBy("table_name").agg(F.transform(F.array_sort(F.collect_list(described)), lambda c: c["text"]).alias("found"))
    filled = F.coalesce("found", "estrutura").alias("estrutura")
    return catalog.join(listed, "table_name", "left").select(*[filled if c == "estrutura" else c for c in catalog.columns])


def run_profile_catalog_tables(spark: SparkSession, root: str) -> DataFrame:
    return profile_catalog_tables(load(spark, root, "table_catalog"), lambda name: load(spark, root, name))
