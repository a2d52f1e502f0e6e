"""Staging keys.

``ID_stg`` is built from a table's declared key columns:

* no key columns: the integer 1 on every row (a marker, not a row number);
* one key column: that column itself, keeping its type;
* several: their text forms joined in order with no separator. Integers give
  plain digits. The result is null when any part is null, as SQL
  concatenation is. Different tuples may give the same text (``'1','23'``
  and ``'12','3'``); ``json_key`` is the unambiguous alternative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakestage.functions.columns import qcol

STAGING_KEY = "ID_stg"
#: JSON options that keep the microseconds of timestamps.
EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def staging_key(columns: Sequence[str] | None) -> Column:
    """The ``ID_stg`` expression for the given key columns (see the module text for the three forms)."""
    columns = list(columns or [])
    if not columns:
        return F.lit(1).cast("int")
    if len(columns) == 1:
        return qcol(columns[0])
    return F.concat(*[qcol(c).cast("string") for c in columns])


def json_key(columns: Sequence[str]) -> Column:
    """The key tuple as a JSON array in key order: strings quoted, numbers plain, null as null.

    Distinct tuples always give distinct texts, so this key never merges rows.
    """
    return F.concat(F.lit("["), F.concat_ws(",", *[_json_value(c) for c in columns]), F.lit("]"))


def _json_value(column: str) -> Column:
    # to_json of a one-element array renders the value with JSON quoting and
    # escapes (null as null); the brackets around it are cut off.
    text = F.to_json(F.array(qcol(column)), EXACT_TIMES)
    return text.substr(F.lit(2), F.length(text) - 2)
