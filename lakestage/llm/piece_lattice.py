"""SentencePiece encoding and decoding.

The pieces that match a word's substrings form its lattice. A fold over the lattice joins, step by
step, the two neighbouring parts whose piece has the best score, the leftmost on ties. That is the rule
of byte-pair models, so the ids are those of the ``sentencepiece`` library.

Each task encodes the texts that lie in it, so that nothing is shuffled. The lattices of all
words that a task meets for the first time are built and folded together, as arrays.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Each step of the fold joins two parts of every word; longer words go to the library.
FOLDED = 48
#: Words whose ids a task keeps from one run of texts to the next.
FREQUENT = 1 << 17
#: Texts are encoded in runs of about this many characters; a longer text is a run of its own.
RUN_CHARS = 1 << 20


def model_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def library_ids(model, word: str) -> list[int]:
    """Ids of one word without the space that the library puts before a text."""
    if word.startswith(SPACE):
        return model.encode(word[1:])
    whole = model.encode("\n" + word)  # a line feed is always a byte piece of its own
    line_feed = model.piece_to_id("<0x0A>")
    return whole[whole.index(line_feed) + 1 :]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


class Pieces:
    """A model's pieces as a tree of their beginnings, for looking up many substrings at once."""

    def __init__(self, model):
        plain = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        children: dict[int, int] = {}
        ends = []
        for i in plain:
            node = 0
            for char in model.id_to_piece(i):
                node = children.setdefault(node << 21 | ord(char), len(children) + 1)
            ends.append(node)
        self.keys = np.array(sorted(children), np.int64)
        self.nodes = np.array([children[key] for key in self.keys.tolist()], np.int64)
        #: The id of the piece that ends at a node, or -1, and its place among all pieces, best first.
        self.ids = np.full(len(children) + 1, -1, np.int64)
        self.ids[ends] = plain
        self.ranks = np.zeros(len(children) + 1, np.int64)
        self.ranks[ends] = np.unique([-model.get_score(i) for i in plain], return_inverse=True)[1]
        self.first_byte = model.piece_to_id("<0x00>")

    def lattice(self, chars: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``start, end, node`` of every piece in ``chars``; ``ends`` says where the word of each character ends."""
        found, start, node, size = [], np.arange(len(chars)), np.zeros(len(chars), np.int64), 0
        while len(start):
            key = node << 21 | chars[start + size]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[place] == key
            start, node, size = start[known], self.nodes[place[known]], size + 1
            piece = self.ids[node] >= 0
            found.append((start[piece], start[piece] + size, node[piece]))
            longer = start + size < ends[start]
            start, node = start[longer], node[longer]
        return tuple(map(np.concatenate, zip(*found)))

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words``, one after the other, and how many each has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        chars, word = code_points("".join(words)), np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes)
        start, end, node = self.lattice(chars, ends[word])
        ids = np.full(len(chars), -1)
        single = end == start + 1
        ids[start[single]] = self.ids[node[single]]
        start, end, node = start[~single], end[~single], node[~single]
        # By word, then rank, then start; one number for all three is sorted faster.
        of = word[start]
        order = np.argsort((of * len(self.ranks) + self.ranks[node]) * sizes.max() + start - (ends - sizes)[of], kind="stable")
        start, end, node = start[order], end[order], node[order]

        # For every place where a word is still cut, the next such place; ``gone`` for all others.
        gone = len(chars) + 1
        after = np.minimum(np.arange(1, len(chars) + 3), gone)
        after[-2:] = len(chars), gone
        while len(start):
            joins = np.flatnonzero(after[after[start]] == end)
            of = word[start[joins]]
            best = joins[np.flatnonzero(np.diff(of, prepend=-1))]
            ids[start[best]] = self.ids[node[best]]
            middle = after[start[best]]
            after[start[best]] = end[best]
            after[middle] = gone
            unfinished = np.zeros(len(words), bool)
            unfinished[of] = True
            left = unfinished[word[start]] & (after[start] != gone) & (after[end] != gone) & (after[start] != end)
            start, end, node = start[left], end[left], node[left]

        parts = np.flatnonzero(after[: len(chars)] != gone)
        # A character without a piece is spelled in bytes.
        spelled = ids[parts] < 0
        codes = chars[parts]
        widths = np.where(spelled, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), 1)
        octets = codes[spelled].astype("<u4").tobytes().decode("utf-32-le").encode()
        result = np.repeat(ids[parts], widths)
        result[np.repeat(spelled, widths)] = self.first_byte + np.frombuffer(octets, np.uint8).astype(np.int64)
        return result.astype(np.int32), np.bincount(word[parts], widths, len(words)).astype(np.int64)


class Encoder:
    """Encodes runs of texts, keeping the ids of up to ``frequent`` words from one run to the next."""

    def __init__(self, pieces: Pieces, path: str, frequent: int):
        self.pieces, self.path, self.frequent, self.model = pieces, path, frequent, None
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Adds the ids of new ``words``, in their order."""
        short = [word for word in words if len(word) <= FOLDED]
        ids, sizes = self.pieces.encode(short) if short else (self.ids[:0], self.sizes[:0])
        if len(short) < len(words):
            self.model = self.model or load(self.path)
            folded = iter(np.split(ids, np.cumsum(sizes)[:-1]) if short else ())
            each = [next(folded) if len(word) <= FOLDED else np.array(library_ids(self.model, word), np.int32) for word in words]
            ids, sizes = np.concatenate(each), np.fromiter(map(len, each), np.int64, len(each))
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        if len(self.numbers) > self.frequent:
            self.forget()
        known, numbers = len(self.numbers), self.numbers
        # No piece reaches over the end of a word with the spaces before it.
        find = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        places, counts = [], [0]
        for text in texts:
            words = find(SPACE + text.replace(" ", SPACE)) if text else []
            places.extend(map(numbers.__getitem__, words))
            counts.append(len(places))
        if len(numbers) > known:
            self.learn(list(islice(numbers, known, None)))
        entry = np.array(places, np.int64)
        sizes, firsts = self.sizes[entry], (np.cumsum(self.sizes) - self.sizes)[entry]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(firsts - bounds[:-1], sizes) + np.arange(bounds[-1])]
        return pa.ListArray.from_arrays(bounds[counts].astype(np.int32), ids)


def encode(docs: DataFrame, path: str | None = None, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id, ids`` of every text of ``docs(doc_id, text)``, as the ``sentencepiece`` library encodes it.

    A task keeps the ids of about ``frequent`` words that it has met and encodes all others anew; the
    result is the same for every number. A null or empty text has no ids. One row for each input row.
    """
    path = model_file(path)
    pieces = Pieces(load(path))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pieces, path, frequent)
        for batch in batches:
            start, texts, size = 0, [], 0
            for row, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= RUN_CHARS or row == batch.num_rows:
                    yield pa.record_batch([batch.column(0)[start:row], encoder.encode(texts)], ["doc_id", "ids"])
                    start, texts, size = row, [], 0

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return given.mapInArrow(encoded, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, text`` of ``encoded(doc_id, ids)``; the inverse of ``encode`` except that null texts come back empty."""
    model = load(model_file(path))
    octets = [f"{int(p[3:5], 16):02X}" if model.is_byte(i) else p.encode().hex() for i in range(len(model)) for p in [model.id_to_piece(i)]]
    table = F.split(F.lit(" ".join(octets)), " ")
    text = F.decode(F.unhex(F.array_join(F.transform("ids", lambda i: F.get(table, i)), "")), "UTF-8")
    return encoded.select("doc_id", F.translate(text, SPACE, " ").substr(F.lit(2), F.length(text)).alias("text"))
