"""Source-to-lake reconciliation.

Rows are compared whole and by position: the i-th column of one side against
the i-th of the other, null equal to null, text exact, decimals by value.

Every comparison here is one shuffle: both sides are tagged, unioned and
grouped by all columns. Grouping treats nulls as equal, and the partial
aggregate before the shuffle collapses repeated rows inside each task, so a
row repeated millions of times costs one record per task, not one hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestage.functions.columns import qcol

_SIDE = "__side"


def _check_compatible(source: DataFrame, target: DataFrame) -> None:
    s_fields, t_fields = source.schema.fields, target.schema.fields
    if len(s_fields) != len(t_fields):
        raise ValueError(
            f"cannot compare rows by position: source has {len(s_fields)} columns, target {len(t_fields)}"
        )
    for i, (a, b) in enumerate(zip(s_fields, t_fields)):
        text_vs_number = (
            isinstance(a.dataType, T.StringType) and isinstance(b.dataType, T.NumericType)
        ) or (isinstance(b.dataType, T.StringType) and isinstance(a.dataType, T.NumericType))
        if text_vs_number:
            raise TypeError(
                f"column {i + 1} compares text with a number ({a.name} {a.dataType.simpleString()} vs "
                f"{b.name} {b.dataType.simpleString()}); cast one side first"
            )
        if isinstance(a.dataType, T.MapType) or isinstance(b.dataType, T.MapType):
            raise TypeError(f"column {i + 1} is a map; compare array_sort(map_entries(...)) instead")


def _tagged_union(source: DataFrame, target: DataFrame) -> DataFrame:
    """Both sides, one after the other; ``unionAll`` matches columns by position and keeps the source's names."""
    return source.withColumn(_SIDE, F.lit(1).cast("tinyint")).unionAll(
        target.withColumn(_SIDE, F.lit(0).cast("tinyint"))
    )


def row_counts_by_side(source: DataFrame, target: DataFrame) -> DataFrame:
    """Every distinct row of either side with ``source_count`` and ``target_count``.

    Columns take the source's names.
    """
    _check_compatible(source, target)
    both = _tagged_union(source, target)
    return both.groupBy(*[qcol(c) for c in source.columns]).agg(
        F.sum(F.col(_SIDE).cast("bigint")).alias("source_count"),
        F.sum((1 - F.col(_SIDE)).cast("bigint")).alias("target_count"),
    )


def missing_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Distinct rows of ``source`` equal to no row of ``target`` (``source EXCEPT target``).

    One-way: rows only in the target, and differences in how often a row
    repeats, are not reported, so an empty result does not prove equality.
    """
    _check_compatible(source, target)
    both = _tagged_union(source, target)
    presence = both.groupBy(*[qcol(c) for c in source.columns]).agg(
        F.max(F.col(_SIDE)).alias("in_source"), F.min(F.col(_SIDE)).alias("not_in_target")
    )
    return presence.where((F.col("in_source") == 1) & (F.col("not_in_target") == 1)).select(
        *[qcol(c) for c in source.columns]
    )


def two_way_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Distinct rows whose number of occurrences differs between the sides, with both counts.

    Empty exactly when the two tables are equal as bags.
    """
    counts = row_counts_by_side(source, target)
    return counts.where(F.col("source_count") != F.col("target_count"))


def column_diff_by_key(source: DataFrame, target: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Per identity whose distinct rows differ between the sides: status and changed columns.

    ``identity`` names columns of the source (matched by position in the
    target). Status is ``missing_in_lake`` (source only), ``extra_in_lake``
    (target only), ``changed`` (one distinct row on each side, listing the
    differing columns in table order) or ``ambiguous`` (several distinct rows on
    a side). Identities whose distinct rows agree are absent.
    """
    columns = list(source.columns)
    presence = row_counts_by_side(source, target).select(
        *columns,
        (F.col("source_count") > 0).alias("in_s"),
        (F.col("target_count") > 0).alias("in_t"),
    )
    row = F.struct(*[F.col(c) for c in columns])
    per_identity = presence.groupBy(*identity).agg(
        F.sum(F.col("in_s").cast("int")).alias("n_s"),
        F.sum(F.col("in_t").cast("int")).alias("n_t"),
        F.sum((F.col("in_s") & F.col("in_t")).cast("int")).alias("n_both"),
        F.max(F.when(F.col("in_s") & ~F.col("in_t"), row)).alias("s_row"),
        F.max(F.when(F.col("in_t") & ~F.col("in_s"), row)).alias("t_row"),
    )
    differs = ~((F.col("n_s") == F.col("n_both")) & (F.col("n_t") == F.col("n_both")))
    status = (
        F.when(F.col("n_t") == 0, "missing_in_lake")
        .when(F.col("n_s") == 0, "extra_in_lake")
        .when((F.col("n_s") == 1) & (F.col("n_t") == 1), "changed")
        .otherwise("ambiguous")
    )
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"s_row.{c}").eqNullSafe(F.col(f"t_row.{c}")), F.lit(c)) for c in columns])
    )
    empty = F.array().cast("array<string>")
    return per_identity.where(differs).select(
        *identity,
        status.alias("status"),
        F.when(status == "changed", changed).otherwise(empty).alias("changed_columns"),
    )
