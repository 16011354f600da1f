"""Documents with similar sets of word n-grams, found by vertical partitioning.

All n-grams have one global order, that of their hashes. The order is cut into
fragments, so each document becomes a row of small segments.

1. Candidates: documents at the threshold differ in few enough n-grams that some
   segments are the same in both. Documents that share a segment are gathered
   around one of them, its centre, which takes one row a document and segment.
2. Overlaps: within such a gathering, common n-grams are counted for one range of
   the order after another, and the partial counts are summed for each pair. Only
   a chain of links between the linked documents is returned, never all pairs.

Documents with the same set are one document up to the last step, however many
they are. A large gathering is compared in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vintagepanel.llm.hashed_words import joined, mixed, word_hashes
from vintagepanel.llm.tables import send_package, stored

#: Documents compared with one another in one task, at most twice as many.
BLOCK_DOCUMENTS = 1000
#: The threshold is LINK_SHARE of 100.
LINK_SHARE = 75


def shingle_set(text: str | None, n: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams; of all words where there are fewer than n."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    size = min(n, len(words))
    grams = joined(*[words[k : len(words) - size + 1 + k] for k in range(size)])
    return np.unique(grams if size == n else mixed(grams + np.uint64(size)))


def _fragments(low: int) -> int:
    """Fragments for sets of ``low`` to ``2 * low`` n-grams.

    Sets that overlap by 75 % differ in two sevenths of their n-grams. With these
    numbers, the chance that the differences hit every segment of such a pair
    is below one in a billion.
    """
    if low < 16:
        return 1 << 20
    return int(low * {16: 1.5, 32: 1, 64: 0.67, 128: 0.5, 256: 0.4, 512: 0.33}.get(low, 0.25))


def segment_keys(grams: np.ndarray) -> np.ndarray:
    """A hash for each segment of a set.

    The number of fragments depends on the size of the set. A set that can match
    one of the next size class is cut in that class's way too.
    """
    if not len(grams):
        return grams
    low = 1 << (len(grams).bit_length() - 1)
    classes = [low, 2 * low] if len(grams) * 100 >= 2 * low * LINK_SHARE else [low]
    keys = []
    for size in classes:
        fragment = (grams >> np.uint64(32)) * np.uint64(_fragments(size)) >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, fragment[1:] != fragment[:-1]])
        keys.append(mixed(np.add.reduceat(mixed(grams), first) + np.uint64(size)))
    return np.concatenate(keys)


def linked_within(sets: list[np.ndarray], ranges: int = 8) -> np.ndarray:
    """For each set the lowest index that links lead to.

    Common n-grams are counted range by range of the global order and summed.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    grams, rows = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(grams, kind="stable")
    grams, rows = grams[order], rows[order]
    new = np.r_[True, grams[1:] != grams[:-1]]
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    rows, column = rows[common], np.unique(column[common], return_inverse=True)[1]
    overlap = np.zeros((n, n), dtype=np.float32)
    width = max(2048, -(-int(column.max(initial=0) + 1) // ranges)) if n < 64 else 4096
    for start in range(0, int(column.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, (start, start + width))
        held = np.zeros((n, width), dtype=np.float32)
        held[rows[a:b], column[a:b] - start] = 1
        overlap += held @ held.T
    links = overlap * 100 >= LINK_SHARE * (sizes[:, None] + sizes - overlap)
    np.fill_diagonal(links, True)
    label = np.arange(n)
    while True:
        lower = np.where(links, label, n).min(axis=1)
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            return label
        label = lower


def _described(docs: DataFrame, text: str) -> DataFrame:
    """``doc_id``, size and identity of each set, and its segments' keys."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t) for t in batch["text"]]
            identity = [int(mixed(s + np.uint64(k := len(s))).sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in sets]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "set_id": pd.array(identity, dtype="Int64"),
                    "segments": [segment_keys(s).view(np.int64) for s in sets],
                }
            )

    rows = docs.select("doc_id", F.col(text).alias("text"))
    return rows.mapInPandas(describe, "doc_id long, n_shingles long, set_id long, segments array<long>")


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that links lead to, from columns ``a`` and ``b``: ``id`` and ``root``.

    Each round joins every id to the lowest neighbour of its neighbourhood and
    writes the remaining links out, so chains shrink by half and nothing is
    computed twice.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    while True:
        # Large star: all higher neighbours of an id point to the lowest of its neighbours.
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        starred = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        starred = stored(starred.where("a <> b").distinct(), "links")
        # Small star: an id and its lower neighbours point to the lowest of them.
        lowest = starred.groupBy("a").agg(F.min("b").alias("root"), F.count("*").alias("n"))
        joined_up = starred.join(lowest, "a").select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("root").alias("b"))
        links = stored(joined_up.where("a <> b").distinct(), "links")
        if links.groupBy("a").count().where("count > 1").isEmpty() and links.join(links.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))


def similar_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Group documents that share 75 % of their distinct five-word n-grams.

    Returns ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``
    (the smallest ``doc_id`` that links lead to, the document's own included) for
    every row. Texts with under five words have one n-gram, the whole text. NULL
    texts and texts without words have an empty set and link to nothing. Case of
    ASCII letters doesn't count. Other columns are ignored.
    """
    send_package(docs.sparkSession)
    described = stored(_described(docs, text), "shingles")
    members = described.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first_doc"))

    # The lowest set id in a segment's gathering is its centre.
    segments = described.where("set_id IS NOT NULL").select("set_id", F.explode("segments").alias("segment"))
    in_segment = Window.partitionBy("segment").orderBy("set_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    around = segments.withColumn("centre", F.first("set_id").over(in_segment)).where("centre <> set_id").select("centre", "set_id").distinct()
    around = stored(around, "gatherings")
    sizes = around.groupBy("centre").agg(F.ceil((F.count("*") + 1) / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    around = around.union(sizes.select("centre", F.col("centre").alias("set_id")))

    # Every two blocks of a gathering meet in one task.
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(other, block).alias("i"), F.greatest(other, block).alias("j"))
    )
    seats = around.join(sizes, "centre").select("set_id", "centre", F.explode(meetings).alias("meeting"))
    seats = seats.join(members, "set_id").groupBy("first_doc").agg(F.collect_list(F.struct("centre", "meeting.i", "meeting.j")).alias("seats"))
    seated = docs.select(F.col("doc_id").alias("first_doc"), F.col(text).alias("text")).join(seats, "first_doc")

    def with_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(grams=[shingle_set(t).tobytes() for t in batch["text"]])[["first_doc", "seats", "grams"]]

    rows = seated.mapInPandas(with_sets, "first_doc long, seats array<struct<centre:long,i:int,j:int>>, grams binary")
    rows = rows.select("first_doc", F.explode("seats").alias("seat"), "grams").select("first_doc", "seat.*", "grams")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("first_doc").sort_values("first_doc")
        ids = rows["first_doc"].to_numpy()
        label = linked_within([np.frombuffer(g, np.uint64) for g in rows["grams"]])
        far = label != np.arange(len(ids))
        return pd.DataFrame({"a": ids[far], "b": ids[label[far]]})

    links = stored(rows.groupBy("centre", "i", "j").applyInPandas(compare, "a long, b long"), "links")
    roots = connected(links)
    classes = members.join(roots, F.col("first_doc") == F.col("id"), "left").select("set_id", F.coalesce("root", "first_doc").alias("component_id"))
    return (
        described.select("doc_id", "n_shingles", "set_id")
        .join(classes, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def one_of_each(docs: DataFrame, text: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones.

    Documents without an id stay. Rows that share an id stay or go together.
    """
    others = similar_documents(docs, text).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
