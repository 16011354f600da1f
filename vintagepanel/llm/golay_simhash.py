"""Near duplicates by 64-bit SimHash fingerprints and Golay-code keys.

Documents link where their fingerprints differ in at most three bits. Comparing
every two fingerprints is out of the question, so each gets keys, and fingerprints
that link share at least one:

* The fingerprint is read as a ring and cut into quarters. However three wrong
  bits fall, some quarter has none, and the 23 bits after it have two at most.
* The binary Golay code has a codeword within three bits of every 23-bit word.
  Two words that differ in at most two bits share a codeword within four bits. A
  word has one such codeword or six.

A key is a quarter's number, its bits, and a codeword near the bits that follow.
Fingerprints that share a key are compared: by a join where a key has few, in
blocks of bounded size, one block pair a task, where it has many.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagepanel.llm.jaccard_join import connected
from vintagepanel.llm.tables import send_package, stored

#: Fingerprints link at so many differing bits or fewer; the keys are made for this number.
MOST_DIFFERENCES = 3
SEED = 42
#: Keys with more fingerprints than this are compared in blocks.
SMALL_GROUP = 50
BLOCK = 1000
#: Generator polynomial of the binary Golay code of length 23.
GOLAY_POLYNOMIAL = 0b101011100011
_WORD = 23
_CHUNK = 1 << 16


def fingerprint(text: str | None, n: int = 3) -> int:
    """SimHash over the hashes of all word n-grams, repeats included; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(n, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    spans = list(zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()))
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(spans), _CHUNK):
        part = spans[k : k + _CHUNK]
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in part), np.dtype("<u8"), len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(spans), bitorder="little")
    return int(bits.view("<u8")[0])


@cache
def codewords() -> np.ndarray:
    """The 4,096 codewords: all multiples of the generator polynomial."""
    message = np.arange(1 << 12, dtype=np.uint32)
    words = np.zeros_like(message)
    for bit in range(12):
        words ^= np.where(message >> bit & 1, GOLAY_POLYNOMIAL << bit, 0).astype(np.uint32)
    return words


@cache
def near_codewords() -> tuple[np.ndarray, np.ndarray]:
    """Errors within four bits that lead from a word to codewords, by syndrome.

    The syndrome of a word is its remainder by the generator polynomial. Returns
    the errors of each syndrome, six or one repeated six times, and how many.
    """
    errors = np.zeros((1 << 11, 6), dtype=np.uint32)
    found = np.zeros(1 << 11, dtype=np.int64)
    one_bit = np.uint32(1) << np.arange(_WORD, dtype=np.uint32)
    level = np.zeros(1, dtype=np.uint32)
    for _ in range(5):
        for error, at in zip(level.tolist(), syndromes(level).tolist()):
            errors[at, found[at]] = error
            found[at] += 1
        # Words with one more bit, each made once: by adding a bit above its highest.
        level = np.concatenate([level[level < bit] | bit for bit in one_bit])
    single = found == 1
    errors[single, 1:] = errors[single, :1]
    return errors, found


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial."""
    rest = words.astype(np.uint32)
    for bit in range(_WORD - 1, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ np.uint32(GOLAY_POLYNOMIAL << (bit - 11)), rest)
    return rest


def keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the fingerprint, and key, for every key of each fingerprint."""
    errors, found = near_codewords()
    rows, out = [], []
    for quarter in range(4):
        turn = np.uint64(16 * quarter)
        ring = fingerprints >> turn | (fingerprints << (np.uint64(64) - turn) if quarter else np.uint64(0))
        exact = ring & np.uint64(0xFFFF)
        word = (ring >> np.uint64(16) & np.uint64((1 << _WORD) - 1)).astype(np.uint32)
        at = syndromes(word)
        row, slot = np.nonzero(np.arange(6) < found[at][:, None])
        codeword = (word[row] ^ errors[at[row], slot]).astype(np.uint64)
        rows.append(row)
        out.append(codeword << np.uint64(18) | exact[row] << np.uint64(2) | np.uint64(quarter))
    return np.concatenate(rows), np.concatenate(out)


def linked_within(fingerprints: np.ndarray) -> np.ndarray:
    """For each fingerprint the lowest index that links lead to."""
    label = np.arange(len(fingerprints))
    differing = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    a, b = np.nonzero(differing <= MOST_DIFFERENCES)
    while True:
        lower = label.copy()
        np.minimum.at(lower, a, label[b])
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _fingerprints(docs: DataFrame, text: str) -> DataFrame:
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": prints.view(np.int64)})

    return docs.select("doc_id", F.col(text).alias("text")).mapInPandas(describe, "doc_id long, bits long")


def _links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the ``first_doc`` of fingerprints, enough to connect all that link."""

    def with_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, key = keys(batch["bits"].to_numpy().view(np.uint64))
            yield batch.iloc[rows].assign(key=key.view(np.int64))

    keyed = stored(prints.mapInPandas(with_keys, "bits long, first_doc long, key long"), "fingerprint-keys")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(keyed.join(sizes, "key"), "shared-keys")

    few = shared.where(F.col("n") <= SMALL_GROUP).drop("n")
    other = few.select("key", F.col("bits").alias("other_bits"), F.col("first_doc").alias("b"))
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))) <= MOST_DIFFERENCES
    pairs = few.join(other, "key").where(near & (F.col("first_doc") < F.col("b"))).select(F.col("first_doc").alias("a"), "b")

    # Every two blocks of a large group meet in one task.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("bits"), blocks).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.struct(F.least(k, block).alias("i"), F.greatest(k, block).alias("j")))
    many = shared.where(F.col("n") > SMALL_GROUP).select("key", "bits", "first_doc", F.explode(meetings).alias("meeting"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("first_doc")
        ids = group["first_doc"].to_numpy()
        label = linked_within(group["bits"].to_numpy().view(np.uint64))
        far = label != np.arange(len(ids))
        return pd.DataFrame({"a": ids[label[far]], "b": ids[far]})

    chains = many.select("key", "meeting.i", "meeting.j", "bits", "first_doc").groupBy("key", "i", "j").applyInPandas(compare, "a long, b long")
    return pairs.union(chains)


def near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Group documents whose fingerprints lead to one another in steps of three bits or fewer.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``
    (the smallest ``doc_id`` that links lead to, the document's own included) for
    every row. The fingerprint covers all three-word n-grams of the whole text,
    repeats included; a shorter text counts as one n-gram. NULL texts and texts
    without words have fingerprint zero and link like any other. Case of ASCII
    letters doesn't count. Documents without an id group too, and name their group
    only where another member has one. Other columns are ignored.
    """
    send_package(docs.sparkSession)
    described = stored(_fingerprints(docs, text), "fingerprints")
    prints = described.groupBy("bits").agg(F.min("doc_id").alias("first_doc"))
    roots = connected(_links(prints.where("first_doc IS NOT NULL")))
    classes = prints.join(roots, F.col("first_doc") == F.col("id"), "left").select("bits", F.coalesce("root", "first_doc").alias("component_id"))
    # Written first, so that the join alone is left to split where one fingerprint has very many documents.
    classes = stored(classes, "fingerprint-classes")
    return described.join(classes, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
