"""Nearest neighbours by inner product through a graph built with NN-descent.

Every vector keeps a list of its nearest known neighbours. The lists start from
comparisons within blocks of vectors that share a landmark. NN-descent rounds
then improve them until they settle: a neighbour's neighbours are likely
neighbours, so each vector is joined with the lists of its nearest ones and keeps
the best it sees. Links are followed both ways. Queries walk the same graph
greedily: each round opens the best vectors found so far that aren't open yet.

Lists carry their members' coordinates as small integers with a factor for each
vector, so a round needs one join, and inner products of integers are exact whatever
the order of summation. The results are ranked by the original vectors in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vintagepanel.llm.tables import send_package, stored

#: Landmarks that vectors are dealt to, at most; they are broadcast.
MOST_LANDMARKS = 4096
#: Vectors compared with one another in one task, about.
BLOCK_VECTORS = 3000
#: Neighbour lists count as settled when a round changes a smaller share of their entries.
SETTLED = 0.001

_NEAR = "array<struct<near:double,low:long>>"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that can take part.

    Vectors that are NULL, empty, zero, hold NULL or non-finite components, or
    haven't the most common length (the longer one of equally common ones), take
    none. An id that occurs several times counts once, with its greatest vector.
    Other columns are dropped.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
        " AND exists(embedding, x -> x <> 0)"
    )
    usual = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("embedding") == (usual["length"] if usual else 0)).groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _small(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``code``: each vector's own factor, then its components as signed bytes."""

    def shrink(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["embedding"].to_numpy()) if len(batch) else np.empty((0, 1))
            # Sums of products stay below 2**24, where single precision is exact.
            most = min(127.0, math.floor(math.sqrt(2**24 / x.shape[1])))
            top = np.abs(x).max(axis=1, keepdims=True)
            small = np.rint(x / top * most).astype(np.int8)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "code": [f.tobytes() + c.tobytes() for f, c in zip(top / most, small)]})

    return rows.mapInPandas(shrink, "vec_id long, code binary")


def _matrix(codes: Iterable[bytes], rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and small integers of ``rows`` vectors."""
    whole = np.frombuffer(b"".join(codes), dtype=np.uint8)
    whole = whole.reshape(rows, len(whole) // rows if rows else 8)
    return whole[:, :8].copy().view(np.float64)[:, 0], whole[:, 8:].view(np.int8).astype(np.float32)


def _scaled(products: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products from those of the integers; the same whichever vector comes first."""
    with np.errstate(over="ignore"):
        return products * np.minimum(a * b, 1e300)


def _best(lists: Column, size: int) -> Column:
    """The nearest of several lists without repeats; ties go to smaller ids."""
    new = lambda s: F.filter(s, lambda x, i: (i == 0) | (x != F.get(s, i - 1)))
    in_order = F.sort_array(F.flatten(lists), asc=False)
    return F.slice(F.element_at(F.transform(F.array(in_order), new), 1), 1, size)


def _first_lists(small: DataFrame, rows: int, degree: int, landmarks_each: int) -> DataFrame:
    """``vec_id`` and ``near``: neighbours within the blocks of the nearest landmarks."""
    count = max(1, min(MOST_LANDMARKS, round(rows * landmarks_each / BLOCK_VECTORS)))
    chosen = small.orderBy(F.xxhash64("vec_id"), "vec_id").limit(count).toPandas()["code"]
    marks = _matrix(chosen, len(chosen))[1]
    # Landmarks differ in direction alone; a long one would draw half of all vectors.
    sent = small.sparkSession.sparkContext.broadcast(marks / np.linalg.norm(marks, axis=1, keepdims=True))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            to_marks = _matrix(batch["code"], len(batch))[1] @ sent.value.T
            near = np.argsort(-to_marks, axis=1, kind="stable")[:, :landmarks_each]
            part = batch.loc[batch.index.repeat(near.shape[1])]
            yield part.assign(landmark=near.ravel().astype(np.int32))[["vec_id", "code", "landmark"]]

    dealt = stored(small.mapInPandas(deal, "vec_id long, code binary, landmark int"), "vector-blocks")
    parts = dealt.groupBy("landmark").agg(F.ceil(F.count("*") / (1.5 * BLOCK_VECTORS)).alias("parts"))
    # Each landmark parts its vectors in another way, so close vectors that one divides can meet at the next.
    part = F.pmod(F.xxhash64("vec_id", "landmark"), F.col("parts"))
    blocks = dealt.join(F.broadcast(parts), "landmark").withColumn("part", part)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("vec_id")
        ids = block["vec_id"].to_numpy()
        factor, x = _matrix(block["code"], len(block))
        size = min(degree, len(ids) - 1)
        if not size:
            return pd.DataFrame({"vec_id": ids, "near": [[]] * len(ids)})
        lists = []
        for start in range(0, len(ids), 500):
            close = _scaled((x[start : start + 500] @ x.T).astype(np.float64), factor[start : start + 500, None], factor)
            close[np.arange(len(close)), start + np.arange(len(close))] = -np.inf
            # All above the last value that fits, then the smallest ids that have it.
            least = np.partition(close, len(ids) - size, axis=1)[:, len(ids) - size, None]
            above, equal = close > least, close == least
            equal &= np.cumsum(equal, axis=1) <= size - above.sum(axis=1, keepdims=True)
            chosen = np.nonzero(above | equal)[1].reshape(-1, size)
            value = np.take_along_axis(close, chosen, 1)
            lists += [[{"near": v, "low": -i} for v, i in zip(vs, ids[c].tolist())] for vs, c in zip(value.tolist(), chosen)]
        return pd.DataFrame({"vec_id": ids, "near": lists})

    found = blocks.groupBy("landmark", "part").applyInPandas(compare, f"vec_id long, near {_NEAR}")
    return found.groupBy("vec_id").agg(_best(F.collect_list("near"), degree).alias("near"))


def _with_codes(lists: DataFrame, small: DataFrame, degree: int) -> DataFrame:
    """The graph: ``vec_id``, its neighbours' ids and their coordinates in one value.

    Neighbours are those in the vector's list and the nearest ``degree`` that list the vector.
    """
    links = lists.select("vec_id", F.explode("near").alias("n")).select("vec_id", "n.near", (-F.col("n.low")).alias("other"))
    nearest_first = Window.partitionBy("other").orderBy(F.desc("near"), "vec_id")
    back = links.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= degree)
    edges = links.select("vec_id", "other").union(back.select("other", "vec_id")).distinct()
    coded = edges.join(small.select(F.col("vec_id").alias("other"), "code"), "other")
    rows = coded.groupBy("vec_id").agg(F.sort_array(F.collect_list(F.struct("other", "code"))).alias("m"))
    return rows.select(F.col("vec_id").alias("open"), F.col("m.other").alias("others"), F.concat_ws("", F.transform("m.code", lambda c: F.hex(c))).alias("hexed")).select(
        "open", "others", F.unhex("hexed").alias("codes")
    )


def _opened(walkers: DataFrame, graph: DataFrame, keep: int) -> DataFrame:
    """What each walker sees in the lists of the vectors it opens.

    ``walkers`` has ``vec_id``, ``code`` and ``open``; returns ``vec_id``, ``near``.
    """

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            my_factor, me = _matrix(batch["code"], len(batch))
            sizes = batch["others"].map(len).to_numpy(dtype=int)
            ids = np.concatenate(batch["others"].to_numpy()) if len(batch) else np.empty(0, int)
            factor, others = _matrix(batch["codes"], len(ids))
            row = np.repeat(np.arange(len(batch)), sizes)
            close = _scaled(np.einsum("ij,ij->i", others, me[row]).astype(np.float64), my_factor[row], factor)
            close[ids == batch["vec_id"].to_numpy()[row]] = -np.inf
            order = np.lexsort((ids, -close, row))
            rank = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            order = order[(rank < keep) & (close[order] > -np.inf)]
            yield pd.DataFrame({"vec_id": batch["vec_id"].to_numpy()[row[order]], "near": close[order], "low": -ids[order]})

    seen = walkers.join(graph, "open").mapInPandas(look, "vec_id long, near double, low long")
    return seen.groupBy("vec_id").agg(F.collect_set(F.struct("near", "low")).alias("near"))


def build_graph(small: DataFrame, degree: int = 40, landmarks_each: int = 3, opened: int = 8) -> tuple[DataFrame, DataFrame]:
    """NN-descent: neighbour lists of every vector, and the graph that queries walk.

    Rounds go on until one changes less than :data:`SETTLED` of the lists' entries.
    """
    lists = stored(_first_lists(small, small.count(), degree, landmarks_each), "neighbours")
    while True:
        graph = stored(_with_codes(lists, small, degree), "graph")
        walkers = lists.select("vec_id", F.explode(F.slice("near", 1, opened)).alias("n")).select("vec_id", (-F.col("n.low")).alias("open"))
        seen = _opened(walkers.join(small, "vec_id"), graph, degree // 2)
        both = lists.withColumn("old", F.col("near")).unionByName(seen, allowMissingColumns=True)
        better = both.groupBy("vec_id").agg(_best(F.collect_list("near"), degree).alias("near"), F.first("old", ignorenulls=True).alias("old"))
        lists = stored(better.select("vec_id", "near", F.size(F.array_except("near", "old")).alias("new")), "neighbours")
        changed = lists.agg(F.sum("new").alias("new"), F.sum(F.size("near")).alias("all")).first()
        lists = lists.drop("new")
        if (changed["new"] or 0) <= SETTLED * (changed["all"] or 0):
            return lists, stored(_with_codes(lists, small, degree), "graph")


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, rounds: int = 5, opened: int = 48, pool: int = 300, **graph_options
) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by largest inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; queries are its rows where
    ``is_query`` holds, and never find themselves. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to smaller ids. Rows that
    :func:`usable_vectors` leaves out take no part. The search is approximate:
    ``opened`` vectors are opened in each of ``rounds`` rounds.
    """
    send_package(vectors.sparkSession)
    rows = stored(usable_vectors(vectors), "vectors")
    small = stored(_small(rows), "vector-codes")
    lists, graph = build_graph(small, **graph_options)

    queries = small.where(is_query)
    state = lists.join(queries, "vec_id").select("vec_id", "code", "near", F.array().cast("array<long>").alias("done"))
    for _ in range(rounds):
        fresh = F.slice(F.filter(F.transform("near", lambda n: -n["low"]), lambda i: ~F.array_contains("done", i)), 1, opened)
        state = stored(state.withColumn("fresh", fresh), "search")
        seen = _opened(state.select("vec_id", "code", F.explode("fresh").alias("open")), graph, 40)
        state = state.join(seen.withColumnRenamed("near", "seen"), "vec_id", "left").select(
            "vec_id",
            "code",
            _best(F.array("near", F.coalesce("seen", F.array().cast(_NEAR))), pool).alias("near"),
            F.concat("done", "fresh").alias("done"),
        )
    # A few more than k are scored exactly, because small integers round.
    found = state.select(F.col("vec_id").alias("query_id"), F.explode(F.slice("near", 1, 3 * k)).alias("n")).select("query_id", (-F.col("n.low")).alias("vec_id"))
    asked = rows.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("asked"))
    product = F.aggregate(F.zip_with("asked", "embedding", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    scored = found.join(rows, "vec_id").join(asked, "query_id").select("query_id", "vec_id", product.alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
