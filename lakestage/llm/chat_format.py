"""Conversations as training text with a loss mask, assembled a column at a time.

A turn is written as its role's opening mark, its text and a closing mark. Marks that occur
inside a text are escaped by one backslash after their first character, and every backslash
already there is kept, so the turns can be read back exactly.

Nothing is joined turn by turn: for a whole batch, numpy works out the length of every segment
and where it starts in the result, and copies marks and texts into one Arrow buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strings that mean something to a reader of the formatted text, and never occur inside a formatted turn.
MARKS = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[TEXT]", "[/ROLE]")
#: Opening and closing marks of the roles that have their own.
ROLES = {"user": ("[INST]", "[/INST]"), "assistant": ("", "</s>")}
#: Marks around any other role: before its name, between name and text, and after the text.
OTHER_ROLE = ("[ROLE]", "[TEXT]", "[/ROLE]")
#: The role whose texts are learned.
LEARNED = "assistant"

#: First characters of marks stand nowhere else in a mark, so matches never overlap.
_FIRST = "[" + "".join(re.escape(c) for c in sorted({m[0] for m in MARKS})) + "]"
_REST = "|".join(re.escape(m[1:]) for m in MARKS)
ESCAPED = re.compile(rf"({_FIRST})\\(\\*)({_REST})")
SPLIT = re.compile("(" + "|".join(map(re.escape, MARKS)) + ")")

#: Turns of one conversation that are formatted together; longer conversations spread over tasks.
BLOCK_TURNS = 1000
#: A conversation's text is continued in a further row beyond about this many bytes.
PART_BYTES = 1 << 25
#: Bytes copied by one pair of index arrays.
STEP = 1 << 21

FORMATTED = "conv_id long, block long, part int, text string, loss_starts array<long>, loss_lengths array<long>"


def escape(texts: pa.Array) -> pa.Array:
    """Texts with one more backslash inside every mark, escaped or not."""
    return pc.replace_substring_regex(texts, rf"({_FIRST})(\\*)({_REST})", r"\1\2\\\3")


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A string array without nulls as its bytes, and the start and length of every string in them."""
    _, offsets, data = strings.cast(pa.large_string()).buffers()
    bounds = np.frombuffer(offsets, np.int64)[strings.offset : strings.offset + len(strings) + 1] if len(strings) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds[:-1], np.diff(bounds)


def scatter(result: np.ndarray, places: np.ndarray, source: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
    """Copy ``source[starts[i]:][:lengths[i]]`` to ``result[places[i]:]`` for every i."""
    ends = np.cumsum(lengths)
    for low in range(0, int(ends[-1]) if len(ends) else 0, STEP):
        high = min(low + STEP, int(ends[-1]))
        rows = np.arange(np.searchsorted(ends, low, "right"), np.searchsorted(ends, high - 1, "right") + 1)
        before = ends[rows] - lengths[rows]
        skipped = np.maximum(low - before, 0)
        n = np.minimum(high - before, lengths[rows]) - skipped
        within = np.arange(high - low) - np.repeat(np.cumsum(n) - n, n) + np.repeat(skipped, n)
        result[np.repeat(places[rows], n) + within] = source[np.repeat(starts[rows], n) + within]


def assemble(segments: list[pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All rows' segments one after another: the bytes, where each row ends, and characters by row and segment."""
    pieces = [string_bytes(s) for s in segments]
    lengths = np.stack([length for _, _, length in pieces], axis=1)
    places = np.cumsum(lengths.ravel()).reshape(lengths.shape) - lengths
    result = np.empty(int(lengths.sum()), np.uint8)
    for i, (data, starts, length) in enumerate(pieces):
        scatter(result, places[:, i], data, starts, length)
    characters = np.stack([pc.utf8_length(s).to_numpy(zero_copy_only=False).astype(np.int64) for s in segments], axis=1)
    return result, np.cumsum(lengths.sum(axis=1)), characters


def role_marks(roles: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Everything before and after the texts of turns with these roles."""
    names = roles.dictionary_encode()
    before, after = [], []
    for role in names.dictionary.to_pylist():
        first, last = ROLES.get(role, (None, OTHER_ROLE[2]))
        before.append(first if first is not None else OTHER_ROLE[0] + escape(pa.array([role], pa.large_string()))[0].as_py() + OTHER_ROLE[1])
        after.append(last)
    return tuple(pa.array(marks, pa.large_string()).take(names.indices) for marks in (before, after))


def first_rows(*columns: pa.Array) -> np.ndarray:
    """Where a new combination of the columns' values begins, null being a value."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = False
    for column in columns:
        missing = column.is_null().to_numpy(zero_copy_only=False)
        values = column.fill_null(0).to_numpy(zero_copy_only=False)
        new[1:] |= (missing[1:] != missing[:-1]) | (values[1:] != values[:-1])
    return np.flatnonzero(new)


def format_turns(part: int, turns: pa.RecordBatch) -> pa.RecordBatch:
    """Rows ``conv_id, block, turn, role, text`` in order as one row for each block, the first being its given part."""
    conv_id, block = turns["conv_id"], turns["block"]
    roles = turns["role"].fill_null("")
    before, after = role_marks(roles)
    data, ends, characters = assemble([before, escape(turns["text"].fill_null("").cast(pa.large_string())), after])
    first = first_rows(conv_id, block)
    last = np.append(first[1:], len(roles)) - 1

    place = np.cumsum(characters.sum(axis=1)) - characters[:, 1] - characters[:, 2]
    begin = (np.cumsum(characters.sum(axis=1)) - characters.sum(axis=1))[first]
    learned = pc.equal(roles, LEARNED).to_numpy(zero_copy_only=False)
    inside = np.repeat(begin, last - first + 1)
    lists = np.append(0, np.cumsum(learned))[np.append(first, len(roles))].astype(np.int32)
    text = pa.StringArray.from_buffers(len(first), pa.py_buffer(np.append(0, ends[last]).astype(np.int32)), pa.py_buffer(data))
    return pa.record_batch(
        [
            conv_id.take(pa.array(first)), block.take(pa.array(first)), pa.array([part] + [0] * (len(first) - 1), pa.int32()), text,
            pa.ListArray.from_arrays(pa.array(lists), pa.array((place - inside)[learned])),
            pa.ListArray.from_arrays(pa.array(lists), pa.array(characters[learned, 1])),
        ],
        ["conv_id", "block", "part", "text", "loss_starts", "loss_lengths"],
    )


def whole_blocks(batches: Iterator[pa.RecordBatch], part_bytes: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Sorted turns regrouped so that a block's rows stay together, and the number of the first block's part.

    A block is held back until another begins; one of more than ``part_bytes`` goes on in a further part.
    """

    def joined(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    held, key, part = [], None, 0
    for whole in batches:
        step = max(1, whole.num_rows * part_bytes // max(whole.nbytes, 1))
        for start in range(0, whole.num_rows, step):
            batch = whole.slice(start, step)
            last = int(first_rows(batch["conv_id"], batch["block"])[-1])
            begins, ends = ((batch["conv_id"][i].as_py(), batch["block"][i].as_py()) for i in (0, last))
            if begins != key:
                if held:
                    yield part, joined(held)
                held, part = [], 0
            if last:
                yield part, joined([*held, batch.slice(0, last)])
                held, part = [], 0
            held.append(batch.slice(last))
            key = ends
            if sum(b.nbytes for b in held) > part_bytes:
                yield part, joined(held)
                held, part = [], part + 1
    if held:
        yield part, joined(held)


def format_conversations(turns: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Format ``turns(conv_id, turn, role, text)`` as one row of text for each conversation.

    Returns ``conv_id, block, part, text, loss_starts, loss_lengths``. The last two hold the places of the
    assistant's texts in ``text``, in characters. Conversations of over 1,000 turns have a row for
    each thousand turn numbers, and texts beyond ``part_bytes`` go on in further parts; in the
    order of ``block`` (null first) and ``part`` the rows make up the conversation.

    Turns are ordered by number, null first; of turns with equal numbers, by role and text. Repeated
    rows are repeated turns. A null role or text counts as empty; turns without ``conv_id`` form a
    conversation of their own. An empty table gives no rows.
    """
    given = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.floor(F.col("turn") / BLOCK_TURNS).cast("long").alias("block"),
        F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in whole_blocks(batches, part_bytes):
            yield format_turns(part, rows)

    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "block", "turn", "role", "text")]
    return given.repartition("conv_id", "block").sortWithinPartitions(*order).mapInArrow(run, FORMATTED)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return ESCAPED.sub(r"\1\2\3", text) if "\\" in text else text


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """The (role, text) pairs of a formatted text."""
    opened = {before: (role, after) for role, (before, after) in ROLES.items() if before}
    bare = next((role, after) for role, (before, after) in ROLES.items() if not before)
    pieces = iter(SPLIT.split(text))
    for piece in pieces:
        mark = next(pieces, None)
        if mark is None:
            return
        if mark in opened:
            role, closing = opened[mark]
            piece, end = next(pieces), next(pieces)
        elif mark == OTHER_ROLE[0]:
            role, between = unescape(next(pieces)), next(pieces)
            piece, end, closing = next(pieces), next(pieces), OTHER_ROLE[2]
            if between != OTHER_ROLE[1]:
                raise ValueError(f"{between} where {OTHER_ROLE[1]} should stand")
        else:
            (role, closing), end = bare, mark
        if end != closing:
            raise ValueError(f"{end} where {closing} should stand")
        yield role, unescape(piece)


def summarise(formatted: DataFrame) -> DataFrame:
    """Read conversations back from their formatted rows, and describe each in one row.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, line feed, text, line feed for each turn),
    ``loss_chars, loss_sha256`` (of what the loss mask covers, unescaped) and ``formatted_chars``.
    Rows stream through their task, so a long conversation is never held whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, current = [], None

        def finish() -> None:
            key, n, turns, chars, loss, total = current
            rows.append((key, n, turns.hexdigest(), chars, loss.hexdigest(), total))

        for batch in batches:
            for conv_id, text, starts, lengths in zip(*(batch[c] for c in ("conv_id", "text", "loss_starts", "loss_lengths"))):
                conv_id, text = conv_id.as_py(), text.as_py()
                if current is None or current[0] != conv_id:
                    if current:
                        finish()
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text):
                    current[1] += 1
                    current[2].update(f"{role}\n{said}\n".encode())
                for start, length in zip(starts.as_py(), lengths.as_py()):
                    said = unescape(text[start : start + length])
                    current[3] += len(said)
                    current[4].update(said.encode())
                current[5] += len(text)
            yield summary(rows)
            rows = []
        if current:
            finish()
            yield summary(rows)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def summary(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)], names)

    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "block", "part")]
    columns = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(digest, columns)
