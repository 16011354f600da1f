"""How far the word frequencies of a language's sources lie apart.

Copied texts are collapsed first: each distinct text of a language is read once,
with the number of copies that each source has of it, and its terms count that
many times. Sources are then compared on the terms they hold. What a term adds
where both or one of the sources lack it follows from its count alone, so it is
worked out once for each different count, not for each term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vintagepanel.llm.tables import send_package, stored

#: A language keeps the terms that so many of its documents hold.
LEAST_DOCUMENTS = 10
#: Terms listed for each source.
TOP_TERMS = 10
#: Terms consist of A to Z in either case and of every character beyond ASCII; other bytes part them.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def collapsed(docs: DataFrame) -> DataFrame:
    """One row a distinct text of a language: ``lang``, ``text``, and its ``sources`` and their ``copies``."""
    digest = docs.withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    held = digest.groupBy("lang", "digest", "source").agg(F.count("*").alias("n"))
    held = held.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("held"))
    texts = digest.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    return texts.join(held, ["lang", "digest"]).select("lang", "text", F.col("held.source").alias("sources"), F.col("held.n").alias("copies"))


def _within(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of all entries of the given rows, where row ``i`` has ``sizes[i]`` entries in turn."""
    first = np.cumsum(sizes) - sizes
    n = sizes[rows]
    return np.arange(n.sum()) + np.repeat(first[rows] - (np.cumsum(n) - n), n)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, by language and source."""
    for batch in batches:
        lang, texts, sources, copies = batch.columns
        letters = [text.encode("utf-8", "replace").translate(_TERM_BYTES) for text in texts.to_pylist()]
        words = pc.ascii_split_whitespace(pa.array(letters, pa.binary()).cast(pa.string()))
        terms = words.flatten().dictionary_encode()
        width = len(terms.dictionary) + 1
        text = np.repeat(np.arange(len(batch)), words.value_lengths())
        # Each term of a text once, with its number; then for each source that has the text.
        pair, times = np.unique(text * width + terms.indices.to_numpy(), return_counts=True)
        sizes = sources.value_lengths().to_numpy()
        entry = _within(pair // width, sizes)
        term, times = np.repeat(pair % width, sizes[pair // width]), np.repeat(times, sizes[pair // width])
        names = sources.flatten().dictionary_encode()
        langs = lang.take(pa.array(np.repeat(np.arange(len(batch)), sizes))).dictionary_encode()
        group = langs.indices.to_numpy() * np.int64(len(names.dictionary)) + names.indices.to_numpy()
        key = group[entry] * width + term
        order = np.argsort(key)
        first = np.flatnonzero(np.r_[True, key[order][1:] != key[order][:-1]][: len(key)])
        if not len(first):
            continue
        weight = copies.flatten().to_numpy()[entry[order]]
        one = order[first]
        counted = pa.RecordBatch.from_arrays(
            [
                langs.dictionary.take(langs.indices.take(pa.array(entry[one]))),
                names.dictionary.take(names.indices.take(pa.array(entry[one]))),
                terms.dictionary.take(pa.array(term[one])),
                pa.array(np.add.reduceat(times[order] * weight, first)),
                pa.array(np.add.reduceat(weight, first)),
            ],
            ["lang", "source", "term", "n", "docs"],
        )
        yield counted.filter(pc.not_equal(counted.column("term"), ""))


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in parts per thousand million, at least 1; exact at any size."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.lit(1) + F.call_function("div", wide(count + 2) * F.lit(10**9).cast("decimal(10,0)"), wide(total + 2 * terms))


def divergence(p: Column, q: Column) -> Column:
    """Squared difference of two shares over their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, text: str = "text") -> DataFrame:
    """Compare each source of a language with the others and with the language.

    A ``pair`` row holds another source (``item``) and the sum of the divergences
    of all kept terms (``value``). A ``term`` row holds a term that the source uses
    more than the language does, and its divergence; each source has its ten
    foremost. ``rank`` counts from 1 by falling value, ties by ``item``.

    NULL texts, languages and sources count as empty ones. A source whose texts
    hold no terms is compared like any other; a language that keeps no term gives
    pairs with value 0. Repeated rows count as often as they occur. Other columns
    are ignored. An empty table gives no rows.
    """
    send_package(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(a) for c, a in ((text, "text"), ("lang", "lang"), ("source", "source"))])
    counted = collapsed(docs).mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    counted = stored(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    kept = counted.groupBy("lang", "term").agg(F.sum("n").alias("of_lang"), F.sum("docs").alias("docs"))
    kept = kept.where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs")
    counts = counted.drop("docs").join(kept, ["lang", "term"])

    # One row a source, those without kept terms too.
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("of_lang").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("held"))
    sources = docs.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    sources = sources.na.fill(0, ["terms", "lang_total", "total", "held"])
    lacking = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms")))
    sources = stored(sources.withColumn("p0", lacking), "sources")
    shares = counts.join(sources.select("lang", "source", "terms", "total", "lang_total", "p0"), ["lang", "source"])
    shares = shares.select(
        "lang", "source", "term", "p0",
        share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("of_lang"), F.col("lang_total"), F.col("terms")).alias("q"),
    )
    shares = stored(shares, "term-shares")

    def other(rows: DataFrame) -> DataFrame:
        return rows.select("lang", *[F.col(c).alias(f"{c}_b") for c in rows.columns if c != "lang"])

    # Terms that both sources hold, less what the two sums below take them for.
    held = shares.drop("q")
    both = held.join(other(held).withColumnRenamed("term_b", "term"), ["lang", "term"])
    p, q, p0, q0 = (F.col(c) for c in ("p", "p_b", "p0", "p0_b"))
    common = divergence(p, q) - divergence(p, q0) - divergence(p0, q) + divergence(p0, q0)
    both = both.where("source < source_b").groupBy("lang", "source", "source_b").agg(F.sum(common).alias("value"))
    # Terms of one source against none of the other, by their different shares.
    alike = shares.groupBy("lang", "source", "p0", "p").agg(F.count("*").alias("n"))
    one = alike.join(other(sources.select("lang", "source", "p0")), "lang").where("source <> source_b")
    one = one.groupBy("lang", "source", "source_b").agg(F.sum(F.col("n") * (divergence(p, q0) - divergence(p0, q0))).alias("value"))
    # All terms, as if neither source held them.
    none = sources.select("lang", "source", "terms", "p0").join(other(sources.select("lang", "source", "p0")), "lang").where("source <> source_b")
    none = none.select("lang", "source", "source_b", F.coalesce(F.col("terms") * divergence(p0, q0), F.lit(0)).alias("value"))
    flipped = lambda rows: rows.select("lang", F.col("source_b").alias("source"), F.col("source").alias("source_b"), "value")
    pairs = none.union(one).union(flipped(one)).union(both).union(flipped(both))
    pairs = pairs.groupBy("lang", "source", F.col("source_b").alias("item")).agg(F.sum("value").alias("value"))

    foremost = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), divergence(p, F.col("q")).alias("value"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair").union(ranked(foremost, "term").where(F.col("rank") <= TOP_TERMS))
