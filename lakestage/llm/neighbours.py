"""Approximate nearest neighbours by several shifted space-filling curves.

Each curve projects the vectors onto a few random directions, shifts them and orders them along
a Hilbert curve, on which near points tend to be close. The order is cut into a fixed number of
strips of about equal size; a query is compared with the strips around its own on every curve, and the
best of all are kept. Vectors spread evenly in many dimensions have no near points
on any curve, so ``reach`` is a share of the whole order: recall stays the same as tables grow.

A strip streams past the queries that look for neighbours in it. Each of them leaves it with its best
``k`` alone, so results grow with the queries, whatever the size of a strip.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakestage.llm.tables import stored

DIRECTIONS, BITS = 8, 7
#: Parts of each curve's order. A table of up to so many vectors stays whole, which finds every neighbour.
STRIPS, WHOLE = 10, 4096
#: Queries that a task holds at once, in bytes of their vectors; more of them meet a copy of the strip.
QUERY_BYTES = 1 << 25
#: Queries and vectors compared in one product of matrices.
ROWS, COLUMNS = 1024, 4096
#: Vectors from which the bounds of strips are taken.
SAMPLE = 20_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of integer points, one row each, with ``bits`` bits a coordinate."""
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(n):
            turned = x[i] & bit != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] & 1 << level, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[i] >> level & 1
    return key


class Curves:
    """Random projections and shifts for each curve, and the bounds of its strips."""

    def __init__(self, size: int, longest: float, count: int, seed: int):
        random = np.random.default_rng(seed)
        self.turns = [np.linalg.qr(random.normal(size=(size + 1, DIRECTIONS)))[0] for _ in range(count)]
        self.shifts = random.uniform(-0.5, 0.5, (count, DIRECTIONS))
        self.longest, self.spread, self.bounds = longest, np.sqrt(size + 1), []

    def keys(self, vectors: np.ndarray, queries: bool) -> list[np.ndarray]:
        """Keys on every curve. An extra coordinate makes the largest inner product the smallest distance."""
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        if queries:
            points = np.hstack([vectors / lengths, np.zeros_like(lengths)])
        else:
            scaled = lengths / self.longest
            points = np.hstack([vectors / self.longest, np.sqrt(np.maximum(0, 1 - scaled**2))])
        out = []
        for turn, shift in zip(self.turns, self.shifts):
            cells = (points @ turn * self.spread + shift + 4) * (1 << BITS) / 8
            out.append(hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64), BITS))
        return out


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


class Best:
    """The ``k`` best vectors seen so far for each of some queries."""

    def __init__(self, queries: np.ndarray, vectors: np.ndarray, k: int, longest: float):
        self.queries, self.vectors, self.k = queries, vectors, k
        #: Scores from which a vector may be among the best, and by how much a product of matrices may be off.
        self.least, self.slack = np.full(len(queries), -np.inf), 1e-12 * longest * np.linalg.norm(vectors, axis=1)
        self.place, self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def look_at(self, ids: np.ndarray, those: np.ndarray) -> None:
        rough, least = self.vectors @ those.T, self.least
        if len(ids) > self.k and np.isneginf(least).any():
            # One more than needed, because a query may meet itself.
            least = np.maximum(least, -np.partition(-rough, self.k, axis=1)[:, self.k])
        place, which = np.nonzero(rough >= (least - self.slack)[:, None])
        others = ids[which] != self.queries[place]
        place, which = place[others], which[others]
        if not len(place):
            return
        # Summed up one by one: the same for equal vectors, unlike the product of matrices.
        runs = [slice(i, i + 65_536) for i in range(0, len(place), 65_536)]
        exact = np.concatenate([(those[which[run]] * self.vectors[place[run]]).sum(axis=1) for run in runs])
        place, ids, scores = np.append(self.place, place), np.append(self.ids, ids[which]), np.append(self.scores, exact)
        order = np.lexsort((ids, -scores, place))
        rank = np.arange(len(order)) - np.searchsorted(place[order], place[order])
        order, rank = order[rank < self.k], rank[rank < self.k]
        self.place, self.ids, self.scores = place[order], ids[order], scores[order]
        last = rank == self.k - 1
        self.least[self.place[last]] = self.scores[last]

    def found(self) -> pa.RecordBatch:
        return pa.record_batch([pa.array(self.queries[self.place]), pa.array(self.ids), pa.array(self.scores)], ["query_id", "vec_id", "score"])


def candidates(vectors: DataFrame, queries: DataFrame, k: int, curves: int, reach: float, seed: int) -> DataFrame | None:
    """``query_id, vec_id, score``: the ``k`` best of every strip that a query is compared with; None without vectors."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    clean = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(fine & F.col("vec_id").isNotNull())
    order = Window.partitionBy("embedding").orderBy("vec_id")
    points, asked = clean(vectors), clean(queries).distinct()
    sizes = points.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return None
    right = F.size("embedding") == sizes["size"]
    points = points.where(right).distinct().withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= k + 1).drop("copy")
    points, asked = stored(points, "points"), stored(asked.where(right), "queries")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    total, longest = points.agg(F.count("*"), F.max(length)).first()
    strips = STRIPS if total > WHOLE else 1
    blocks = max(1, -(-asked.count() * 8 * sizes["size"] // QUERY_BYTES))

    plan = Curves(sizes["size"], longest, curves, seed)
    sample = points.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow()
    plan.bounds = [np.quantile(keys, np.arange(1, strips) / strips) for keys in plan.keys(as_matrix(sample["embedding"]), False)]
    window = int(np.ceil(round(reach * strips, 9)))

    def placed(df: DataFrame, is_query: bool) -> DataFrame:
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    keys = plan.keys(as_matrix(batch.column(1)), is_query)
                    place = np.stack([np.searchsorted(b, key) for b, key in zip(plan.bounds, keys)], axis=1)
                    yield pa.record_batch([*batch.columns, pa.array(list(place), pa.list_(pa.int64()))], ["vec_id", "embedding", "places"])

        places = df.mapInArrow(place, "vec_id long, embedding array<double>, places array<long>")
        return places.select("vec_id", "embedding", F.posexplode("places").alias("curve", "strip"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each meeting's queries come first, then the vectors of its strip."""
        meeting, best = None, []
        for batch in batches:
            meetings, passing = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            changes = np.flatnonzero(np.diff(meetings * 2 + passing)) + 1
            for start, end in zip([0, *changes], [*changes, len(batch)]):
                if start == end:
                    continue
                if meetings[start] != meeting:
                    yield from (b.found() for b in best)
                    meeting, best = meetings[start], []
                step = COLUMNS if passing[start] else ROWS
                for i in range(start, end, step):
                    part = batch.slice(i, min(step, end - i))
                    ids, those = part.column(2).to_numpy(), as_matrix(part.column(3))
                    if passing[start]:
                        for b in best:
                            b.look_at(ids, those)
                    else:
                        best.append(Best(ids, those, k, longest))
        yield from (b.found() for b in best)

    def meeting(block: Column) -> Column:
        return ((F.col("curve") * strips + F.col("strip")) * blocks + block).alias("meeting")

    near = F.sequence(F.greatest(F.col("strip") - window, F.lit(0)), F.least(F.col("strip") + window, F.lit(strips - 1)))
    looking = placed(asked, True).withColumn("strip", F.explode(near))
    looking = looking.select(meeting(F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), F.lit(0).cast("long").alias("passing"), "vec_id", "embedding")
    passing = placed(points, False).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    passing = passing.select(meeting(F.col("block")), F.lit(1).cast("long").alias("passing"), "vec_id", "embedding")
    met = looking.union(passing).repartition("meeting").sortWithinPartitions("meeting", "passing")
    return met.mapInArrow(compare, "query_id long, vec_id long, score double")


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, curves: int = 4, reach: float = 0.3, seed: int = 3
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, itself left out.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id, rank, vec_id, score``, nearest
    first and ties to the smaller ``vec_id``. Vectors that are null, zero, hold a null or non-finite
    number, or have another length than most take no part. ``reach`` is the share of each
    curve searched on either side of a query, rounded up to whole strips. Of equal vectors only the ``k + 1`` smallest ids are
    candidates, because no others can be in a result.
    """
    pairs = candidates(vectors, queries, k, curves, reach, seed)
    if pairs is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = pairs.distinct().withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")
