"""Assigning keys to the ranges that contain them (account ranges of statement items).

A range ``[lo, hi]`` holds a key when ``lo <= key <= hi`` as text; inverted
ranges (``lo > hi``) hold nothing. The join is an equi-join on digit prefixes: every
number of a range begins with exactly one of a few prefixes, at most 172 for ten digits
however wide the range is (``1100000000`` to ``1349999999`` needs ``11``, ``12``, ``130`` to ``134``).
A range has a row for each of them, a key looks up its own first digits, and the exact
bounds check runs on those pairs alone.

Bounds that are no numbers of one length cannot be split that way; such ranges meet every key. Keys that
are no numbers, or shorter than the bounds, meet every range. Both are exceptions in account data.

Range tables are small dimension tables: after a measured row count they are broadcast and the
keys are never shuffled. A range table too large for that is joined by a shuffle on the prefix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.operators.sizing import is_small

#: Stand where a prefix would: met by every number, by every other key, and by every key that is to be kept.
_ANY, _OTHER, _KEPT = "", "*", "+"


def _is_number(text: Column) -> Column:
    return text.rlike(r"^[0-9]+\z")


def covering_prefixes(lo: Column, hi: Column) -> Column:
    """The fewest digit prefixes that split the numbers from ``lo`` to ``hi``, two texts of equal length."""
    size = F.length(lo)
    digits = F.array(*[F.lit(str(d)) for d in range(10)])
    # Zeros at the end of lo and nines at the end of hi need no prefixes of their own.
    lo_used, hi_used = F.length(F.regexp_replace(lo, r"0+\z", "")), F.length(F.regexp_replace(hi, r"9+\z", ""))
    shared = F.size(F.filter(F.sequence(F.lit(1), size), lambda i: lo.substr(F.lit(1), i) == hi.substr(F.lit(1), i)))

    def at(i: Column) -> Column:
        before_lo, before_hi = lo.substr(F.lit(1), i - 1), hi.substr(F.lit(1), i - 1)
        own_lo, own_hi = lo.substr(i, F.lit(1)), hi.substr(i, F.lit(1))
        between = F.transform(F.filter(digits, lambda d: (d > own_lo) & (d < own_hi)), lambda d: F.concat(before_lo, d))
        above = F.transform(F.filter(digits, lambda d: (d > own_lo) & (i <= lo_used)), lambda d: F.concat(before_lo, d))
        below = F.transform(F.filter(digits, lambda d: (d < own_hi) & (i <= hi_used)), lambda d: F.concat(before_hi, d))
        return F.when(i == shared + 1, between).when(i > shared + 1, F.concat(above, below)).otherwise(F.array().cast("array<string>"))

    ends = F.array(lo.substr(F.lit(1), F.greatest(lo_used, shared + 1)), hi.substr(F.lit(1), F.greatest(hi_used, shared + 1)))
    return F.when((lo_used <= shared) & (hi_used <= shared), F.array(lo.substr(F.lit(1), shared))).otherwise(
        F.array_distinct(F.concat(F.flatten(F.transform(F.sequence(F.lit(1), size), at)), ends))
    )


def within_ranges(
    keys: DataFrame,
    key: str,
    ranges: DataFrame,
    lo: str = "vonkt",
    hi: str = "bilkt",
    equi: Sequence[tuple[str, str]] = (),
    max_broadcast_rows: int | None = None,
    keep_keys: bool = False,
) -> DataFrame:
    """Join of ``keys`` with every range that holds ``key``.

    ``equi`` lists extra ``(key side, range side)`` column pairs that must be
    equal (for example the chart of accounts). With ``keep_keys`` every row of ``keys`` also comes
    once without a range, so that none is lost. Output columns are those of
    both inputs; name them apart beforehand.
    """
    low, high = F.col(lo), F.col(hi)
    splits = _is_number(low) & _is_number(high) & (F.length(low) == F.length(high))
    prefixes = F.when(splits, covering_prefixes(low, high)).otherwise(F.array(F.lit(_ANY)))
    split = ranges.where(low <= high).withColumn("__prefix", F.explode(F.concat(prefixes, F.array(F.lit(_OTHER)))))
    longest, used = split.where(F.col("__prefix") != _OTHER).agg(F.max(F.length(high)), F.collect_set(F.length("__prefix"))).first()

    number = _is_number(F.col(key)) & (F.length(key) >= (longest or 0))
    own = F.array(*[F.substring(F.col(key), 1, n) for n in sorted(used)]).cast("array<string>")
    looked_up = F.when(number, own).otherwise(F.array(F.lit(_OTHER)))
    if keep_keys:
        looked_up = F.concat(looked_up, F.array(F.lit(_KEPT)))
        nothing = ranges.sparkSession.createDataFrame([(_KEPT,)], "__prefix string")
        split = split.unionByName(nothing, allowMissingColumns=True)
    side = F.broadcast(split) if is_small(split, max_broadcast_rows) else split
    holds = (F.col(key) >= low) & (F.col(key) <= high)
    for k, r in equi:
        holds = holds & (F.col(k) == F.col(r))
    if keep_keys:
        holds = holds | (F.col("__prefix") == _KEPT)
    keyed = keys.withColumn("__looked_up", F.explode(looked_up))
    return keyed.join(side, (F.col("__looked_up") == F.col("__prefix")) & holds).drop("__prefix", "__looked_up")
