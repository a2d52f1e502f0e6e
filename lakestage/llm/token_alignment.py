"""Which tokens of two tokenizers cover the same bytes of a text.

Each tokenizer's tokens and the text's bytes form an incidence matrix: a row for each token, with a
one for each byte it covers. The product of one matrix with the other's transpose has an entry for
every pair of overlapping tokens. The matrices are sparse and kept as compressed rows; the product is
built row by row, each row gathering the rows its columns name.

Offsets where tokens of both end cut the tokens into groups. Products with the groups' incidence
matrix link the tokens that share a group.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.llm.packing import SPLIT, SPLIT_SINGLE_SPACED
from lakestage.llm.tables import stored

#: Bytes of text whose incidence matrices are multiplied at once.
RUN_BYTES = 1 << 20
#: The most frequent id pairs, whose counts are looked up where a text's links lie; the others are joined.
COMMON_PAIRS = 1 << 20

ALIGNED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups_sha256 string,"
    " pairs array<struct<pair: long, times: int>>"
)


def byte_tokenizer(tokenizer_file: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """The encoder of a byte-level BPE ``tokenizers`` file, reading marks in texts as plain text, and every id's bytes."""
    import re

    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as file:
        model = json.load(file)
    added = {token["id"] for token in model["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(printable)]
    as_byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(other)}
    ranks = {bytes(map(as_byte.__getitem__, token)): rank for token, rank in model["model"]["vocab"].items() if rank not in added}
    exact, single = (
        tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        for name, pattern in (("exact", SPLIT), ("single", SPLIT_SINGLE_SPACED))
    )
    repeated_space = re.compile(r"\s\s").search
    octets = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        octets[rank] = token
    return lambda text: (exact if repeated_space(text) else single).encode_ordinary(text), octets


def piece_tokenizer(model_file: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """The encoder of a SentencePiece model, which puts a space before the text, and every id's bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    octets = [
        bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]
    return model.encode, octets


def multiply(rows: np.ndarray, columns: np.ndarray, bounds: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of a product's entries, in order of row and column.

    The left matrix has ones at (``rows``, ``columns``), sorted by row. Row r of the right matrix has
    ones at ``values[bounds[r]:bounds[r + 1]]``. Each row of the left gathers the right rows its columns
    name; entries met several times are one.
    """
    n = bounds[columns + 1] - bounds[columns]
    row = np.repeat(rows, n)
    column = values[np.arange(len(row)) - np.repeat(np.cumsum(n) - n - bounds[columns], n)]
    if len(row) and ((row[1:] == row[:-1]) & (column[1:] < column[:-1])).any():
        order = np.lexsort((column, row))
        row, column = row[order], column[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (column[1:] != column[:-1])
    return row[new], column[new]


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of overlapping tokens of two sequences over the same bytes, some of the first's tokens at a time."""
    first = 0
    while first < len(ends_a):
        low = int(ends_a[first - 1]) if first else 0
        last = max(first + 1, int(np.searchsorted(ends_a, low + RUN_BYTES, "right")))
        high = int(ends_a[last - 1])
        rows = np.repeat(np.arange(first, last), np.diff(ends_a[first:last], prepend=low))
        over = np.arange(np.searchsorted(ends_b, low, "right"), np.searchsorted(ends_b, high - 1, "right") + 1)
        covering = np.repeat(over, np.diff(np.clip(ends_b[over], low, high), prepend=low))
        yield multiply(rows, np.arange(high - low), np.arange(high - low + 1), covering)
        first = last


def group_names(tables: tuple[np.ndarray, np.ndarray], ids: tuple[np.ndarray, np.ndarray], bounds: tuple[np.ndarray, np.ndarray]) -> str:
    """The groups as text: ``a1,a2|b1;a3|b2,b3``. ``tables`` hold each id followed by each of the three separators."""
    (names_a, names_b), (a, b), (to_a, to_b) = tables, ids, bounds
    text = np.empty(len(a) + len(b), object)
    closes_a, closes_b = np.zeros(len(a), int), np.zeros(len(b), int)
    closes_a[to_a[1:] - 1], closes_b[to_b[1:] - 1] = 1, 2
    text[np.arange(len(a)) + np.repeat(to_b[:-1], np.diff(to_a))] = names_a[closes_a, a]
    text[np.arange(len(b)) + np.repeat(to_a[1:], np.diff(to_b))] = names_b[closes_b, b]
    return "".join(text.tolist())[:-1]


def align_texts(tokenizer_file: str, model_file: str):
    """For each text: its tokens, groups and links under both tokenizers, and how often it links each pair of ids."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encode_a, octets_a), (encode_b, octets_b) = byte_tokenizer(tokenizer_file), piece_tokenizer(model_file)
        length_a, length_b = (np.array([len(o) for o in octets], np.int64) for octets in (octets_a, octets_b))
        names = tuple(np.array([[f"{i}{end}" for i in range(len(o))] for end in ",|;"], object) for o in (octets_a, octets_b))

        def one(text: str | None) -> tuple:
            nothing = (0, 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int32))
            if not text:
                return nothing
            a, b = encode_a(" " + text), encode_b(text)
            written = b" " + text.encode()
            if b"".join(map(octets_a.__getitem__, a)) != written or b"".join(map(octets_b.__getitem__, b)) != written:
                return nothing
            a, b = np.array(a, np.int64), np.array(b, np.int64)
            ends_a, ends_b = np.cumsum(length_a[a]), np.cumsum(length_b[b])
            pairs = [a[i] * len(octets_b) + b[j] for i, j in overlaps(ends_a, ends_b)]
            common = np.intersect1d(ends_a, ends_b, assume_unique=True)
            to_a, to_b = (np.append(0, np.searchsorted(ends, common) + 1) for ends in (ends_a, ends_b))
            # A row of the groups' product with both matrices holds its tokens of either; how many links that makes needs only their numbers.
            shared = int((np.diff(to_a) * np.diff(to_b)).sum())
            digest = hashlib.sha256(group_names(names, (a, b), (to_a, to_b)).encode()).hexdigest()
            pair, times = np.unique(np.concatenate(pairs), return_counts=True)
            return len(a), len(b), len(common), sum(map(len, pairs)), shared, digest, pair, times.astype(np.int32)

        def rows(ids: list, found: list[tuple]) -> pa.RecordBatch:
            *figures, pair, times = zip(*found)
            lists = np.append(0, np.cumsum([len(p) for p in pair])).astype(np.int32)
            linked = pa.StructArray.from_arrays([pa.array(np.concatenate(pair)), pa.array(np.concatenate(times))], ["pair", "times"])
            columns = [pa.array(c, pa.int64()) for c in (*zip(*ids), *figures[:5])] + [pa.array(figures[5], pa.string())]
            return pa.record_batch(
                columns + [pa.ListArray.from_arrays(pa.array(lists), linked)],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_group_links", "groups_sha256", "pairs"],
            )

        for batch in batches:
            ids, found, size = [], [], 0
            for row, doc_id, text in zip(*batch.columns):
                ids.append((row.as_py(), doc_id.as_py()))
                found.append(one(text.as_py()))
                size += len(found[-1][-1])
                if size > RUN_BYTES:
                    yield rows(ids, found)
                    ids, found, size = [], [], 0
            if ids:
                yield rows(ids, found)

    return align


def add_counts(pairs: np.ndarray, counts: np.ndarray, best: np.ndarray):
    """For each text: what its common pairs add to its figures, and its other pairs."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = batch["pairs"]
            bounds = linked.offsets.to_numpy().astype(np.int64)
            pair, times = (linked.values.field(i).to_numpy() for i in (0, 1))
            owner = np.repeat(np.arange(len(linked)), np.diff(bounds))
            pair, times = pair[bounds[0] : bounds[-1]], times[bounds[0] : bounds[-1]].astype(np.int64)
            place = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
            known = pairs[place] == pair if len(pairs) else np.zeros(len(pair), bool)
            count = np.where(known, counts[place], 0) if len(pairs) else np.zeros(len(pair), np.int64)
            is_best = known & (count == best[pair % len(best)])
            sums = [np.zeros(len(linked), np.int64) for _ in range(2)]
            np.add.at(sums[0], owner, times * is_best)
            np.add.at(sums[1], owner, times * count)
            lists = np.append(0, np.cumsum(np.bincount(owner[~known], minlength=len(linked)))).astype(np.int32)
            rest = pa.StructArray.from_arrays([pa.array(pair[~known]), pa.array(times[~known].astype(np.int32))], ["pair", "times"])
            yield pa.record_batch(
                [batch["row"], pa.array(sums[0]), pa.array(sums[1]), pa.ListArray.from_arrays(pa.array(lists), rest)],
                ["row", "n_best", "count_sum", "rest"],
            )

    return add


def align(docs: DataFrame, tokenizer_file: str | None = None, model_file: str | None = None, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Align the tokens that two tokenizers give for every text of ``docs(doc_id, text)``.

    A is a byte-level BPE ``tokenizers`` file, applied to a space and the text; B a SentencePiece model,
    which adds that space itself. They default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the
    folder named by the environment variable TOKENIZER_DIR. Two tokens link when they cover a common byte.

    Returns for each row ``doc_id``; ``n_a, n_b``, its tokens; ``n_groups``; ``n_links``; ``n_best``, links whose
    two ids are linked as often in all documents as B's id is with any; ``count_sum``, the links' counts in
    all documents added up; ``groups_sha256`` of the groups' ids; and ``n_group_links``, pairs of tokens that share a group.

    Texts that are null or empty, or that either tokenizer changes, have no tokens: zeros and an empty
    text. Repeated rows count each time; very long texts are aligned a megabyte at a time; an empty table gives no rows.
    """
    folder = "" if tokenizer_file and model_file else os.environ["TOKENIZER_DIR"]
    files = tokenizer_file or os.path.join(folder, "byte_bpe_50k.json"), model_file or os.path.join(folder, "piece_bpe_32k.model")
    given = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    aligned = stored(given.mapInArrow(align_texts(*files), ALIGNED), "aligned")

    size_b = len(piece_tokenizer(files[1])[1])
    counted = stored(aligned.select(F.inline("pairs")).groupBy("pair").agg(F.sum("times").alias("count")), "pair-counts")
    by_id = counted.groupBy((F.col("pair") % size_b).alias("b")).agg(F.max("count").alias("best")).toArrow()  # one row for each id of B at most
    best = np.zeros(size_b, np.int64)
    best[by_id["b"].to_numpy()] = by_id["best"].to_numpy()
    common = counted.orderBy(F.desc("count"), "pair").limit(common_pairs).toArrow().sort_by("pair")
    add = add_counts(common["pair"].to_numpy(), common["count"].to_numpy(), best)

    figures = "row long, n_best long, count_sum long, rest array<struct<pair: long, times: int>>"
    looked_up = stored(aligned.select("row", "pairs").mapInArrow(add, figures), "looked-up")
    best_of = docs.sparkSession.createDataFrame(by_id.rename_columns(["b", "best"]))
    rare = looked_up.select("row", F.inline("rest")).join(counted, "pair").join(F.broadcast(best_of), F.col("pair") % size_b == F.col("b"))
    more = rare.groupBy("row").agg(
        F.sum(F.when(F.col("count") == F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
        F.sum(F.col("times") * F.col("count")).alias("more_count"),
    )
    joined = aligned.drop("pairs").join(looked_up.drop("rest"), "row").join(more, "row", "left")
    return joined.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"),
        "groups_sha256", "n_group_links",
    )
