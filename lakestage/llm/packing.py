"""Packing documents into fixed-length training sequences with minimum bin slack.

A document's tokens are cut into full windows and one remainder. Full windows are
sequences of their own. The remainders are packed by the minimum-bin-slack rule:
each window starts from the longest remainder left, and a subset-sum dynamic
program over a bitset finds the remainders that fill it closest to its capacity.

Only the number of remainders of each length matters for the plan, so the program
runs on at most ``capacity`` counters whatever the corpus size. Spark then hands
every remainder its place in the plan.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakestage.llm.tables import stored

#: The vocabulary's rule for splitting text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same rule without its look-ahead, which only matters where white space repeats.
SPLIT_SINGLE_SPACED = SPLIT.replace(r"|\s+(?!\S)", "")

#: Remainders of one length are numbered in this many slices, so a frequent length spreads over tasks.
SLICES = 64

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, slice int"


def byte_bpe_encoder(tokenizer_file: str) -> Callable[[str], list[int]]:
    """An encoder giving the ids of a byte-level BPE ``tokenizers`` JSON file.

    The ids equal those of the ``tokenizers`` library; encoding runs in ``tiktoken``,
    which is several times as fast. Only texts that contain one of the file's added tokens, such as
    an end-of-text mark, go to the library itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file)
    vocab = library.get_vocab(with_added_tokens=False)
    added = [token.content for token in library.get_added_tokens_decoder().values()]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(printable)]
    as_byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(other)}
    ranks = {
        bytes(as_byte[c] for c in token): rank
        for token, rank in vocab.items()
        if all(c in as_byte for c in token) and not token.startswith("<|")
    }
    exact, single = (
        tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        for name, pattern in (("exact", SPLIT), ("single", SPLIT_SINGLE_SPACED))
    )
    repeated_space = re.compile(r"\s\s").search

    def encode(text: str) -> list[int]:
        if any(token in text for token in added):
            return library.encode(text, add_special_tokens=False).ids
        return (exact if repeated_space(text) else single)._core_bpe.encode_ordinary(text)

    return encode


def cut_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and cut every document into windows of ``capacity`` and a remainder."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe_encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = array("I", encode(text.as_py() or ""))
                ids.append(end_id)
                data, total = memoryview(ids.tobytes()), len(ids)
                part = ((doc_id or 0) * 0x9E3779B1 >> 8) % SLICES  # copies of one text spread over the slices
                for start in range(0, total, capacity):
                    length = min(capacity, total - start)
                    crc = zlib.crc32(data[4 * start : 4 * (start + length)])
                    rows.append((doc_id, start, length, crc, total, part))
            columns = zip(*rows) if rows else [[]] * 6
            types = [pa.int64()] * 5 + [pa.int32()]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "slice"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def fill_window(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths and how often each is taken so that their sum is as near to ``room`` as the counts allow.

    Bit ``s`` of the set is on when some choice of lengths sums to ``s``. Each step keeps
    the set before it, from which the choice is traced back. Multiples of one length are
    added in powers of two, and the search ends once the room is filled exactly.
    """
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            take = min(times, left)
            steps.append((reach, length, take))
            reach |= reach << (length * take) & mask
            left, times = left - take, times * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, defaultdict(int)
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return dict(chosen)


def plan_windows(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Window contents and how many windows get them, using up ``counts`` (length -> remainders)."""
    counts = {length: n for length, n in counts.items() if n}
    plan = []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        content = fill_window({k: v for k, v in counts.items() if v}, capacity - longest)
        counts[longest] += 1
        content[longest] = content.get(longest, 0) + 1
        windows = min(counts[length] // n for length, n in content.items())
        plan.append((content, windows))
        for length, n in content.items():
            counts[length] -= n * windows
            if not counts[length]:
                del counts[length]
    return plan


class Places:
    """Where the n-th remainder of a length goes: its sequence and offset."""

    def __init__(self, plan: list[tuple[dict[int, int], int]]):
        used, rows, first = defaultdict(int), defaultdict(list), 0
        for content, windows in plan:
            offset = 0
            for length in sorted(content, reverse=True):
                n = content[length]
                rows[length].append((used[length], n, first, offset))
                used[length] += n * windows
                offset += n * length
            first += windows
        self.rows = {length: np.array(r, dtype=np.int64).T for length, r in rows.items()}

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
        for size in np.unique(length):
            at = length == size
            begins, each, first, start = self.rows[int(size)]
            k = np.searchsorted(begins, rank[at], side="right") - 1
            nth = rank[at] - begins[k]
            sequence[at] = first[k] + nth // each[k]
            offset[at] = start[k] + nth % each[k] * size
        return sequence, offset


def pack(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every document of ``docs(doc_id, text)`` into sequences of at most ``capacity`` tokens.

    Returns one row per piece of a document: ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset, padded_length``. A document's tokens are those of
    its text plus ``end_id``. A null text counts as empty, so every document has at least
    one token; a null ``doc_id`` stays null; repeated rows are packed as often as they
    occur; an empty table gives no rows. ``padded_length`` is ``capacity``, or the
    sequence's own length where that is a power of two.
    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder named by the
    environment variable TOKENIZER_DIR.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = stored(cut_pieces(docs, file, capacity, end_id), "pieces")

    short = pieces.where(F.col("length") < capacity)
    groups = short.groupBy("length", "slice").count().collect()  # capacity * SLICES rows at most
    counts, starts = defaultdict(int), {}
    for length, part, n in sorted(tuple(r) for r in groups):
        starts[length, part] = counts[length]
        counts[length] += n
    plan = plan_windows(counts, capacity)
    places, planned = Places(plan), sum(windows for _, windows in plan)
    filled = {}
    first = 0
    for content, windows in plan:
        filled[first] = sum(length * n for length, n in content.items())
        first += windows
    firsts, sums = np.array(list(filled), np.int64), np.array(list(filled.values()), np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch["length"].to_numpy()
            begin = [starts[key] for key in zip(length.tolist(), batch["slice"].to_pylist())]
            sequence, offset = places.of(length, batch["nth"].to_numpy() - 1 + np.array(begin, np.int64))
            total = sums[np.searchsorted(firsts, sequence, side="right") - 1]
            padded = np.where(total & (total - 1), capacity, total)
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.record_batch(
                [*(batch[name] for name in names), pa.array(sequence), pa.array(offset), pa.array(padded)],
                [*names, "sequence_id", "offset", "padded_length"],
            )

    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    numbered = short.withColumn(
        "nth", F.row_number().over(Window.partitionBy("length", "slice").orderBy("ids_crc32", "doc_id", "start"))
    )
    placed = numbered.mapInArrow(place, columns + ", sequence_id long, offset long, padded_length long")
    whole = pieces.where(F.col("length") == capacity).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.monotonically_increasing_id() + planned).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        F.lit(capacity).cast("long").alias("padded_length"),
    )
    return placed.unionByName(whole)
