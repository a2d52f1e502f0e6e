"""Clusters of vectors around centroids, with distance bounds that save most comparisons.

For each vector the table keeps its distance to its own centroid and to the next nearest, and the
round they were measured in. Every round's centroids are kept too. A later round loosens the two distances by how
far centroids have moved in all since then, in a straight line: never more than the sum of their moves round by
round. While the loosened distances cannot have changed places, the vector stays where it is;
otherwise all its distances are measured again.

Vectors are whole numbers, so distances, sums and centroids are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.llm.tables import stored

#: Largest component, so that squared distances of vectors with up to 64 components fit 64 bits.
LARGEST = 1 << 27
#: Below this size, sums of 64 products are exact in double precision.
EXACT_IN_DOUBLE = 1 << 22
#: Relative error allowed for when comparing rounded distances.
MARGIN = 1e-9

STATE = "vec_id long, units array<int>, cluster int, near double, next double, measured int"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to all centroids."""
    number = np.float64 if max(np.abs(vectors).max(initial=0), np.abs(centroids).max()) < EXACT_IN_DOUBLE else np.int64
    products = (vectors.astype(number) @ centroids.astype(number).T).astype(np.int64)
    return (vectors**2).sum(axis=1)[:, None] - 2 * products + (centroids**2).sum(axis=1)


def assign(history: np.ndarray):
    """Moves every vector to the nearest of the last centroids in ``history`` (round, centroid, component)."""
    now = len(history) - 1
    moved = np.sqrt(((history[now] - history).astype(np.float64) ** 2).sum(axis=2))  # since each round, by centroid

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["units"].flatten().to_numpy().astype(np.int64).reshape(len(batch), history.shape[2])
            cluster, near, following, measured = (batch[c].to_numpy().copy() for c in ("cluster", "near", "next", "measured"))
            unseen = measured < 0
            since = np.where(unseen, now, measured)
            others = moved[since].copy()
            others[np.arange(len(batch)), cluster] = 0
            stay = near + moved[since, cluster] < (following - others.max(axis=1)) * (1 - MARGIN) - MARGIN
            again = np.flatnonzero(unseen | ~stay)
            if len(again):
                distances = squared_distances(vectors[again], history[now])
                cluster[again] = distances.argmin(axis=1)  # of equals the first
                nearest = np.sort(np.sqrt(distances.astype(np.float64)), axis=1)
                near[again] = nearest[:, 0]
                following[again] = nearest[:, 1] if nearest.shape[1] > 1 else np.inf
                measured[again] = now
            yield pa.record_batch(
                [batch["vec_id"], batch["units"], pa.array(cluster), pa.array(near), pa.array(following), pa.array(measured)],
                ["vec_id", "units", "cluster", "near", "next", "measured"],
            )

    return run


def next_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every cluster's mean, rounded down; a cluster without vectors keeps its centroid."""
    sums = [F.sum(F.col("units")[i].cast("decimal(38,0)")).alias(f"sum_{i}") for i in range(centroids.shape[1])]
    found = centroids.copy()
    for row in state.groupBy("cluster").agg(F.count("*"), *sums).collect():  # one row for each centroid at most
        found[row[0]] = [int(total) // row[1] for total in row[2:]]
    return found


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Cluster ``vectors(vec_id, embedding)`` around ``k`` centroids in ``rounds`` rounds of k-means.

    Components are multiplied by ``scale`` and rounded down to whole numbers first. The centroids start as the vectors with the
    smallest SHA-256 of ``<seed>:<vec_id>``. Returns ``vec_id, cluster, distance`` (squared, to the nearest
    centroid; of equals the first), ``cluster_inertia`` and ``inertia``, the distances summed over the cluster and over all, and
    ``centroid_sha256``.

    Vectors that are null, have another number of components, or hold null, non-finite or enormous ones
    (over 2**27 when scaled) take no part. Repeated rows count each time, and a null ``vec_id`` stays null. Fewer than ``k``
    vectors are as many centroids; an empty table gives no rows.
    """
    fits = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST), F.lit(False)))
    kept = vectors.where((F.size("embedding") == dimensions) & fits).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("units"),
    )
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("null"))), 256)
    first = kept.orderBy(chance, "units").limit(k).select("units").collect()
    history = np.array([r.units for r in first], np.int64).reshape(1, len(first), dimensions)
    unseen = [F.lit(0).alias("cluster"), F.lit(0.0).alias("near"), F.lit(0.0).alias("next"), F.lit(-1).alias("measured")]
    state = kept.select("vec_id", "units", *unseen)
    if first:
        for _ in range(rounds):
            state = stored(state.mapInArrow(assign(history), STATE), "clusters")
            history = np.concatenate([history, next_centroids(state, history[-1])[None]])
        state = state.mapInArrow(assign(history), STATE)

    final = history[-1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch["units"].flatten().to_numpy().astype(np.int64).reshape(len(batch), dimensions)
            distance = ((units - final[batch["cluster"].to_numpy()]) ** 2).sum(axis=1)
            yield pa.record_batch([batch["vec_id"], batch["cluster"], pa.array(distance)], ["vec_id", "cluster", "distance"])

    placed = stored(state.mapInArrow(measure, "vec_id long, cluster int, distance long"), "distances")
    sums = {r.cluster: int(r.inertia) for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in final.tolist()]
    of_cluster = F.col("cluster") + 1
    return placed.select(
        "vec_id", "cluster", "distance",
        F.element_at(F.array(*[F.lit(sums.get(i, 0)).cast("long") for i in range(len(final))] or [F.lit(0).cast("long")]), of_cluster).alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"),
        F.element_at(F.array(*map(F.lit, digests or [""])), of_cluster).alias("centroid_sha256"),
    )
