"""K-means on integer vectors, with a table of pivot distances to skip comparisons.

Each vector's distances to a few fixed pivots are computed once and stored. In
every round, the difference between a vector's and a centroid's distance to the
same pivot is a lower bound of the distance between the two. Only centroids whose
bound doesn't exceed the best distance so far are compared exactly, in integers.

Vectors never move between tasks: a round reads the stored table, and each task
returns one sum a centroid. All sums are exact, so the result doesn't depend on
how Spark deals out the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagepanel.llm.tables import send_package, stored

#: Larger components could make squared distances exceed 64 bits.
LARGEST_INTEGER = 1 << 27
PIVOTS = 16


def integer_points(vectors: DataFrame, dimensions: int, scale: int, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``point``: components times ``scale``, rounded down."""
    limit = LARGEST_INTEGER / scale
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < limit))
    return vectors.where((F.size(vector) == dimensions) & usable).select(
        "vec_id", F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("point")
    )


def squared_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of ``a`` to the same row of ``b``, or to its only row."""
    gap = a.astype(np.int64) - b
    return np.einsum("ij,ij->i", gap, gap)


def choose_pivots(points: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the points, each the farthest in total from those chosen before."""
    chosen, total = [0], squared_distance(points, points[:1]) ** 0.5
    while len(chosen) < min(n, len(points)):
        total[chosen] = -1
        chosen.append(int(total.argmax()))
        total += squared_distance(points, points[chosen[-1:]]) ** 0.5
    return points[chosen]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.column_stack([squared_distance(points, pivot[None]) ** 0.5 for pivot in pivots])


def nearest_centroids(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, centroids_to_pivots: np.ndarray):
    """Number of each point's nearest centroid (the smaller on ties), and the squared distance."""
    bound = np.zeros((len(points), len(centroids)))
    for mine, theirs in zip(to_pivots.T, centroids_to_pivots.T):
        np.maximum(bound, np.abs(mine[:, None] - theirs), out=bound)
    # Less what rounding can have added to a difference.
    bound = np.maximum(bound - 1e-12 * (to_pivots.max(initial=0) + centroids_to_pivots.max(initial=0)), 0) ** 2 * (1 - 1e-12)
    guess = bound.argmin(axis=1)
    label, best = guess.copy(), squared_distance(points, centroids[guess])
    for c, centroid in enumerate(centroids):
        left = np.flatnonzero((bound[:, c] <= best) & (guess != c))
        distance = squared_distance(points[left], centroid[None])
        nearer = (distance < best[left]) | ((distance == best[left]) & (c < label[left]))
        label[left[nearer]], best[left[nearer]] = c, distance[nearer]
    return label, best


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def cluster(
    vectors: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2
) -> DataFrame:
    """Assign every vector to one of ``k`` clusters.

    Vectors take part if they have ``dimensions`` components, all finite and below
    ``2**27 / scale`` in size. The first centroids are those with the smallest
    SHA-256 of ``seed:vec_id``; a centroid without vectors stays where it is.
    Repeated rows count as often as they occur. Fewer than ``k`` vectors give as
    many clusters; none give no rows. Other columns are ignored.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distance summed over the cluster and over all vectors) and
    ``centroid_sha256``, a digest of the cluster's centroid.
    """
    spark = vectors.sparkSession
    send_package(spark)
    points = integer_points(vectors, dimensions, scale)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(rank.asc_nulls_last(), "point").limit(k).collect()
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], result)
    centroids = np.array([row.point for row in first], dtype=np.int64)
    pivots = choose_pivots(centroids, PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = pivot_distances(_matrix(batch.column("point"), dimensions), pivots)
            offsets = np.arange(0, distances.size + 1, len(pivots), dtype=np.int32)
            lists = pa.ListArray.from_arrays(offsets, distances.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "point", "to_pivots"])

    table = stored(points.mapInArrow(measure, "vec_id long, point array<int>, to_pivots array<double>"), "pivot-distances")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray, centroids_to_pivots: np.ndarray):
        points = _matrix(batch.column("point"), dimensions)
        to_pivots = _matrix(batch.column("to_pivots"), len(pivots))
        return points, *nearest_centroids(points, to_pivots, centroids, centroids_to_pivots)

    for _ in range(rounds):
        places = centroids, pivot_distances(centroids, pivots)

        def add_up(batches: Iterator[pa.RecordBatch], places=places) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros((len(places[0]), dimensions), dtype=np.int64), np.zeros(len(places[0]), dtype=np.int64)
            for batch in batches:
                points, label, _ = assigned(batch, *places)
                order = np.argsort(label, kind="stable")
                held, start = np.unique(label[order], return_index=True)
                if len(held):
                    sums[held] += np.add.reduceat(points[order].astype(np.int64), start, axis=0)
                    counts += np.bincount(label, minlength=len(counts))
            held = np.flatnonzero(counts)
            offsets = np.arange(0, len(held) * dimensions + 1, dimensions, dtype=np.int32)
            lists = pa.ListArray.from_arrays(offsets, sums[held].ravel())
            yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(counts[held]), lists], ["cluster", "n", "sums"])

        partial = table.mapInArrow(add_up, "cluster int, n long, sums array<long>")
        total = partial.groupBy("cluster").agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(dimensions)])
        centroids = centroids.copy()
        for number, n, *sums in total.collect():  # one row a centroid
            centroids[number] = [s // n for s in sums]

    places = centroids, pivot_distances(centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, label, distance = assigned(batch, *places)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(label.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    members = stored(table.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = dict(members.groupBy("cluster").agg(F.sum("distance")).collect())  # one row a centroid
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    facts = [(c, int(i), sum(inertia.values()), digests[c]) for c, i in inertia.items()]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(facts), "cluster").select(*[part.split()[0] for part in result.split(", ")])
