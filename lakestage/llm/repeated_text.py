"""Removal of byte strings that repeat anywhere in the corpus, however the texts overlap.

A rolling hash cuts every text into phrases that depend on its content alone: a phrase is
the stretch of all strings of the given length whose smallest rolling hash lies at the
same byte. Equal passages therefore yield equal phrases wherever they stand. Spark counts
the dictionary of phrases; where a phrase occurs twice, every string in it does. Only
phrases at the edge of a repeated passage share a part with others, and only their strings
are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.llm.hashing import Substrings, runs, signed
from lakestage.llm.tables import stored

#: Bytes under the rolling hash.
TRIGGER = 32
#: Bits for a position next to a hash, and the strings looked at in one go.
PLACE_BITS = 24
STRETCH = 1 << 23


def window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring keys."""
    count = len(keys) - width + 1
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def phrases(octets: np.ndarray, offsets: np.ndarray, length: int) -> tuple[Substrings, np.ndarray]:
    """Rows of (text, first string, last string, trigger) of every phrase, as places in the run."""
    hashes, found = Substrings(octets), []
    width = length - TRIGGER + 1
    for base in range(0, max(len(octets) - length + 1, 0), STRETCH):
        starts = np.arange(base, min(base + STRETCH + width - 1, len(octets) - TRIGGER + 1))
        rolling = (hashes.sums[starts + TRIGGER] - hashes.sums[starts]) * hashes.inverse[starts]
        rolling = (rolling ^ (rolling >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        keys = rolling >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | (starts - base).astype(np.uint64)
        trigger = (window_minima(keys, width) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64) + base
        first = np.arange(base, base + len(trigger))
        text = np.searchsorted(offsets, first, side="right") - 1
        whole = first + length <= offsets[text + 1]
        first, text, trigger = first[whole], text[whole], trigger[whole]
        if len(first):
            new = np.flatnonzero((np.diff(trigger) != 0) | (np.diff(first) != 1)) + 1
            begins, ends = np.append(0, new), np.append(new, len(first)) - 1
            found.append(np.stack([text[begins], first[begins], first[ends], trigger[begins]]))
    return hashes, np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)


PHRASES = "text_id long, phrase long, first long, last long, left_half long, right_half long"


def parse_texts(length: int):
    """Every text's phrases: hash, the range of strings, and hashes of the half before and after the trigger.

    Each string of a phrase contains one of the halves. A half that no string of the phrase contains is null.
    """
    half = (length - TRIGGER) // 2

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, octets, offsets in runs(batch.column(1)):
                hashes, (text, first, last, trigger) = phrases(octets, offsets, length)
                phrase = hashes.hash(first, last + length) + (trigger - first).astype(np.uint64)
                reaches_left, reaches_right = trigger - first >= half, trigger - last <= length - TRIGGER - half
                left = hashes.hash(np.where(reaches_left, trigger - half, trigger), trigger + TRIGGER)
                right = hashes.hash(trigger, np.where(reaches_right, trigger + TRIGGER + half, trigger))
                yield pa.record_batch(
                    [
                        pa.array(ids[row + text]), pa.array(signed(phrase)),
                        pa.array(first - offsets[text]), pa.array(last - offsets[text]),
                        pa.array(signed(left), mask=~reaches_left), pa.array(signed(right) ^ 1, mask=~reaches_right),
                    ],
                    ["text_id", "phrase", "first", "last", "left_half", "right_half"],
                )

    return parse


STRINGS = "part int, n long, text_ids array<long>, gaps binary, owners binary, places binary"


def packing_of(values: np.ndarray) -> bytes:
    """Numbers packed byte by byte: first the lowest byte of each, last the highest."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    octets = np.frombuffer(pa.decompress(data, n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(octets.reshape(size, n).T).view(kind).ravel()


def send_strings(length: int, parts: int):
    """Hashes of the strings of edge phrases, dealt to ``parts``; texts come with their phrases' ranges.

    A string that occurs twice in a batch is known to repeat (parts below 0) and is sent once, for others to meet.
    """

    def rows(part: np.ndarray, ids: np.ndarray, hashes: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(part, kind="stable")
        numbers, begins = np.unique(part[order], return_index=True)
        out = []
        for number, mine in zip(numbers, np.split(order, begins[1:])):
            present, owner = np.unique(ids[mine], return_inverse=True)
            # Within a part the hashes are in order, so the gaps between them are short.
            packed = [packing_of(x) for x in (np.diff(hashes[mine], prepend=np.uint64(0)), owner.astype(np.uint32), places[mine].astype(np.uint32))]
            out.append((int(number), len(mine), present, *packed))
        columns = zip(*out) if out else [[]] * 6
        types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 3]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["part", "n", "text_ids", "gaps", "owners", "places"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ranges = batch.column(0).to_numpy(), batch.column(2)
            for row, octets, offsets in runs(batch.column(1)):
                starts, owners = [], []
                for n, begin in enumerate(offsets[:-1]):
                    for span in ranges[row + n].as_py():
                        starts.append(np.arange(span["first"], span["last"] + 1) + begin)
                        owners.append(np.full(len(starts[-1]), n))
                if not starts:
                    continue
                starts, owners = np.concatenate(starts), np.concatenate(owners)
                hashes = Substrings(octets).hash(starts, starts + length)
                places = starts - offsets[owners]
                order = np.argsort(hashes, kind="stable")
                hashes, places, texts = hashes[order], places[order], ids[row + owners[order]]
                fresh = np.ones(len(hashes), bool)
                fresh[1:] = hashes[1:] != hashes[:-1]
                repeated = ~fresh
                repeated[:-1] |= ~fresh[1:]
                yield rows(-1 - texts[repeated] % parts, texts[repeated], hashes[repeated], places[repeated])
                yield rows((hashes[fresh] % np.uint64(parts)).astype(np.int64), texts[fresh], hashes[fresh], places[fresh])

    return send


def meet(part: pa.Table) -> pa.Table:
    """Places of the strings that repeat among the blocks of one part; all of them in a part below 0."""
    ids, hashes, places = [], [], []
    for row in part.to_pylist():
        ids.append(np.array(row["text_ids"], np.int64)[unpacked(row["owners"], row["n"], np.uint32)])
        hashes.append(np.cumsum(unpacked(row["gaps"], row["n"], np.uint64)))
        places.append(unpacked(row["places"], row["n"], np.uint32).astype(np.int64))
    ids, hashes, places = map(np.concatenate, (ids, hashes, places))
    if part["part"][0].as_py() < 0:
        return by_text(ids, places)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    repeated = np.zeros(len(hashes), bool)
    repeated[1:] |= same
    repeated[:-1] |= same
    return by_text(ids[order][repeated], places[order][repeated])


def by_text(ids: np.ndarray, places: np.ndarray) -> pa.Table:
    """One row for each text with the ranges that its places form."""
    order = np.lexsort((places, ids))
    ids, places = ids[order], places[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (places[1:] > places[:-1] + 1)
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(ids)) - 1
    return pa.table({"text_id": ids[begins], "first": places[begins], "last": places[ends]} if len(ids) else {c: pa.array([], pa.int64()) for c in ("text_id", "first", "last")})


FIGURES = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
RESULTS = [figure.split()[0] for figure in FIGURES.split(", ")]


def covered(spans: list[dict], size: int, length: int) -> np.ndarray:
    """Which bytes of a text the strings starting in ``spans`` cover."""
    change = np.zeros(size + 1, np.int32)
    for span in spans or ():
        change[span["first"]] += 1
        change[span["last"] + length] -= 1
    return np.cumsum(change[:-1]) > 0


def plain_text(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias("text")


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``text_id, spans``: where strings start that occur elsewhere, for each distinct text of ``docs(document, text_id)``."""
    parsed = stored(docs.select("text_id", plain_text("document.text")).mapInArrow(parse_texts(length), PHRASES), "phrases")
    dictionary = parsed.groupBy("phrase").agg(
        F.count("*").alias("times"),
        F.min(F.struct("text_id", "first", "last", "left_half", "right_half")).alias("at"),
    )
    dictionary = stored(dictionary, "dictionary")

    halves = dictionary.select("phrase", "times", F.explode(F.array("at.left_half", "at.right_half")).alias("half")).where("half is not null")
    shared = halves.groupBy("half").agg(F.count("*").alias("phrases"), F.min("times").alias("times")).where("phrases > 1 and times = 1")
    edges = dictionary.join(halves.join(shared.select("half"), "half").select("phrase").distinct(), "phrase").select("at.*")
    spans = edges.groupBy("text_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    # Of copies of a text, the one with the smallest id stands for all. Both joins with the texts deal whole
    # documents by text_id, so that Spark shuffles them once, whatever other columns they have.
    own = F.coalesce(F.col("document.doc_id").cast("long"), F.lit(-(1 << 63)))
    one = docs.groupBy("text_id").agg(F.min(own).alias("one"))
    wanted = spans.join(one, "text_id").withColumnRenamed("text_id", "wanted")
    known = docs.join(wanted, (F.col("text_id") == F.col("wanted")) & (own <= F.col("one")))
    parts = max(16, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    strings = known.select("text_id", plain_text("document.text"), "ranges", "document").mapInArrow(send_strings(length, parts), STRINGS)
    met = strings.groupBy("part").applyInArrow(meet, "text_id long, first long, last long")
    whole = parsed.select("text_id", "phrase", "first", "last").join(dictionary.where("times > 1").select("phrase"), "phrase")
    found = met.unionByName(whole.select("text_id", "first", "last"))
    return found.groupBy("text_id").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Take out of every text of ``docs(doc_id, text)`` what repeats.

    Each byte that lies in a ``length``-byte string which also starts anywhere else in the
    corpus, the same text included, is removed; overlaps count, and strings are judged on the
    input. Returns, for each row, ``document`` (the input row as a struct), ``n_bytes, n_removed,
    n_spans, kept_sha256`` and the remaining bytes in ``kept``, which may split a character.
    A null text counts as empty. Repeated rows repeat each other and lose all but short texts.
    """
    given = docs.select(F.struct("*").alias("document"), F.xxhash64(plain_text("text")).alias("text_id"))
    spans = repeated_spans(given, length).withColumnRenamed("text_id", "spans_of")
    joined = given.join(spans, F.col("text_id") == F.col("spans_of"), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, spans in zip(batch.column("text"), batch.column("spans")):
                data = (value.as_py() or "").encode()
                if spans.is_valid:
                    gone = covered(spans.as_py(), len(data), length)
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                    n_spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                else:
                    kept, n_spans = data, 0
                out.append((len(data), len(data) - len(kept), n_spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = zip(*out) if out else [[]] * 5
            types = [pa.int64()] * 3 + [pa.string(), pa.binary()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.record_batch([batch.column("document"), *arrays], ["document", *RESULTS])

    return joined.select("document.text", "spans", "document").mapInArrow(cut, f"document {given.schema['document'].dataType.simpleString()}, {FIGURES}")
