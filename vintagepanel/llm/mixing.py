"""Mixing sources to target weights, as blocks drawn into output shards.

Every source's documents are dealt into blocks by hash. A source whose target
is r times its size gives each block floor(r) times and draws the rest from
its blocks in a random order. How many block draws of each source a shard gets
is decided by a splitting tree: a node's draws are divided between its two
halves with multivariate hypergeometric counts, down to single shards, so the
quotas add up exactly and no shuffle of all draws is needed. A source's draws
then fill the shards' quotas in random order, and each shard orders its
documents by hash.

Only DataFrame operations are used. The tables that hold one row a source, a
block or a shard are small against the documents, whatever their skew.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagepanel.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: A source gives at most so many times its size.
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    """Words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that each source should give, from ``source`` and ``source_size``.

    Sources in code point order, NULL last, weigh 1, 2, 3, 1, 2, 3 and so on
    and share the total of all sizes. No target exceeds :data:`MOST_REPEATS`
    times the source's size; the excess goes to the others by weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", (F.row_number().over(in_order) - 1) % 3 + 1).withColumn(
        "most", F.col("source_size") * MOST_REPEATS
    )
    # Sources are filled from the one that reaches its limit first. "level" is the
    # words a unit of weight gets if all sources before this one stop at their limit.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - (F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, 0)) - F.col("most"))) / (
        F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    )
    levelled = weighed.withColumn("level", level).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    common = F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(everything)
    return levelled.withColumn("common", common).select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("most").cast("double")).otherwise(F.col("common") * F.col("weight")).alias("target"),
    )


def _chance(*parts: Column) -> Column:
    """A number in (0, 1) that depends on the parts alone."""
    return (F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` items out of ``total`` are among the ``marked`` ones.

    Inverts the distribution, walking outwards from its mode; values over 12
    standard deviations away have no weight in double precision.
    """

    def from_mode(p: Column) -> Column:
        n, k, d = p["n"], p["k"], p["d"]
        mode = F.floor((d + 1) * (k + 1) / (n + 2))
        spread = F.sqrt(d * (k / n) * (1 - k / n) * (n - d) / F.greatest(n - 1, F.lit(1.0)))
        steps = F.ceil(12 * spread + 12)
        up = F.least(F.least(d, k) - mode, steps).cast("int")
        down = F.least(mode - F.greatest(F.lit(0.0), d + k - n), steps).cast("int")

        def walk(count: Column, goal: Column, sign: int, start: Column) -> Column:
            """Weights relative to the mode's, summed; ``x`` is where the sum passes the goal."""

            def step(a: Column, i: Column) -> Column:
                x = mode + sign * (i - 1)
                rise = (k - x) * (d - x) / ((x + 1) * (n - k - d + x + 1))
                fall = x * (n - k - d + x) / F.greatest((k - x + 1) * (d - x + 1), F.lit(1e-9))
                w = a["w"] * (rise if sign > 0 else fall)
                total_now = a["sum"] + w
                x_now = F.when((a["x"] < 0) & (total_now >= goal), x + sign).otherwise(a["x"])
                return F.struct(w.alias("w"), total_now.alias("sum"), x_now.cast("double").alias("x"))

            none = F.array().cast("array<int>")
            first = F.struct(F.lit(1.0).alias("w"), start.cast("double").alias("sum"), F.lit(-1.0).alias("x"))
            return F.aggregate(F.when(count >= 1, F.sequence(F.lit(1), count)).otherwise(none), first, step)

        never = F.lit(float("inf"))
        whole = F.struct(walk(up, never, 1, F.lit(1.0))["sum"].alias("up"), walk(down, never, -1, F.lit(0.0))["sum"].alias("down"))

        def pick(sums: Column) -> Column:
            goal = p["u"] * (sums["up"] + sums["down"])
            return F.when(goal <= 1, mode).when(goal <= sums["up"], walk(up, goal, 1, F.lit(1.0))["x"]).otherwise(
                F.greatest(walk(down, goal, -1, sums["up"])["x"], F.greatest(F.lit(0.0), d + k - n))
            )

        return F.element_at(F.transform(F.array(whole), pick), 1)

    values = F.struct(total.cast("double").alias("n"), marked.cast("double").alias("k"), drawn.cast("double").alias("d"), chance.alias("u"))
    sure = (marked == 0) | (drawn == 0) | (total == 0)
    result = F.element_at(F.transform(F.array(values), from_mode), 1)
    return F.when(sure, 0).when(drawn == total, marked).otherwise(result).cast("long")


def shard_quotas(draws: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Split each source's block draws among shards; the counts add up exactly.

    ``draws`` has ``source`` and ``draws``. Returns ``source``, ``shard``,
    ``quota``. Shards get equal numbers of draws, give or take one.
    """
    node = draws.agg(F.sort_array(F.collect_list(F.struct(F.col("source").isNull().alias("last"), "source", F.col("draws").cast("long").alias("draws")))).alias("counts"))
    node = node.select("counts", F.lit(0).alias("low"), F.lit(shards).alias("high"))
    for _ in range(max(0, math.ceil(math.log2(max(shards, 1))))):
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        every = F.aggregate("counts", F.lit(0).cast("long"), lambda a, c: a + c["draws"])
        half = F.round(every * (middle - F.col("low")) / (F.col("high") - F.col("low"))).cast("long")

        def share(a: Column, c: Column) -> Column:
            x = hypergeometric(a["n"], c["draws"], a["d"], _chance(F.lit(seed), F.col("low"), F.col("high"), F.size(a["left"])))
            return F.element_at(
                F.transform(
                    F.array(x),
                    lambda v: F.struct((a["n"] - c["draws"]).alias("n"), (a["d"] - v).alias("d"), F.concat(a["left"], F.array(v)).alias("left")),
                ),
                1,
            )

        first = F.struct(every.alias("n"), half.alias("d"), F.array().cast("array<bigint>").alias("left"))
        node = node.withColumn("middle", middle).withColumn("left", F.aggregate("counts", first, share)["left"])
        with_draws = lambda value: F.zip_with("counts", "left", lambda c, v: F.struct(c["last"].alias("last"), c["source"].alias("source"), value(c, v).alias("draws")))
        halves = F.array(
            F.struct(with_draws(lambda c, v: v).alias("counts"), F.col("low").alias("low"), F.col("middle").alias("high")),
            F.struct(with_draws(lambda c, v: c["draws"] - v).alias("counts"), F.col("middle").alias("low"), F.col("high").alias("high")),
        )
        same = F.array(F.struct("counts", "low", "high"))
        node = node.select(F.explode(F.when(F.col("high") - F.col("low") > 1, halves).otherwise(same)).alias("half")).select("half.*")
    return node.select(F.col("low").alias("shard"), F.explode("counts").alias("c")).select("c.source", "shard", F.col("c.draws").alias("quota"))


def mix_sources(
    docs: DataFrame, text: str = "text", shard_words: int = 5_000_000, block_rows: int = 1024, seed: int = 0
) -> DataFrame:
    """Where each document goes in a mix that meets :func:`source_targets`.

    Returns ``docs`` with a struct column ``mix``: the document's ``size`` in
    words, its source's ``source_size`` and ``target``, and ``places``, an
    array with the shard of every time the document is drawn (empty: never;
    at most three). Reruns over the same rows agree. A source misses its target
    by less than the smallest document it has left over. Repeated rows are drawn
    alike; a NULL or empty text has size 0; columns named ``mix`` are replaced.
    """
    measured = docs.select(
        F.xxhash64(F.lit(seed), "doc_id", F.xxhash64(text)).alias("spot"), "source", word_count(F.col(text)).alias("size")
    )
    measured = stored(measured, "mix-sizes")
    totals = measured.agg(F.count("*").alias("rows"), F.sum("size").alias("words")).first()
    blocks = max(1, math.ceil(totals["rows"] / block_rows))
    shards = max(1, math.ceil((totals["words"] or 0) / shard_words))
    block = F.pmod(F.col("spot"), F.lit(blocks))

    by_block = stored(measured.groupBy("source", block.alias("block")).agg(F.sum("size").alias("words"), F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least")), "mix-blocks")
    targets = source_targets(by_block.groupBy("source").agg(F.sum("words").alias("source_size")))

    # Whole rounds of a source, then blocks in random order up to the rest of its target.
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), F.lit("order"), "source", "block"), "block")
    planned = (
        by_block.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("rounds", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("rounds") * F.col("source_size"))
        .withColumn("start", F.sum("words").over(order) - F.col("words"))
        .withColumn("wanted", F.greatest(F.lit(0.0), F.least(F.col("words").cast("double"), F.col("rest") - F.col("start"))))
        .withColumn("part", (F.col("wanted") > 0) & (F.col("wanted") < F.col("words")))
    )
    planned = stored(planned, "mix-plan")

    # The block that the rest ends in (one a source) gives the documents that still fit, in hash order.
    # The words left over go on to the next block that has a document short enough, until none has.
    edge = planned.where("part").select(F.col("source").alias("of"), F.col("block").alias("at"), "start", "wanted")

    def fill(a: Column, d: Column) -> Column:
        fits = d["size"] <= a["left"]
        return F.struct(
            F.when(fits, a["left"] - d["size"]).otherwise(a["left"]).alias("left"),
            F.when(fits, F.concat(a["chosen"], F.array(d["spot"]))).otherwise(a["chosen"]).alias("chosen"),
        )

    cuts = None
    while True:
        filled = (
            measured.withColumn("block", block)
            .join(F.broadcast(edge), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
            .groupBy("source", "block")
            .agg(F.sort_array(F.collect_list(F.struct("spot", "size"))).alias("rows"), F.first("start").alias("start"), F.first("wanted").alias("wanted"))
            .withColumn("filled", F.aggregate("rows", F.struct(F.col("wanted").alias("left"), F.array().cast("array<bigint>").alias("chosen")), fill))
            .select("source", "block", "start", "filled.*")
        )
        filled = stored(filled, "mix-cuts")
        cuts = filled if cuts is None else cuts.union(filled)
        later = F.col("p.source").eqNullSafe(F.col("f.source")) & (F.col("p.start") > F.col("f.start")) & (F.col("p.least") <= F.col("f.left"))
        edge = (
            planned.alias("p")
            .join(F.broadcast(filled).alias("f"), later)
            .groupBy(F.col("p.source").alias("of"))
            .agg(F.min(F.struct("p.start", "p.block")).alias("next"), F.first("f.left").alias("wanted"))
            .select("of", F.col("next.block").alias("at"), "next.start", "wanted")
        )
        edge = stored(edge, "mix-edges")
        if edge.isEmpty():
            break

    carried = cuts.select(F.col("source").alias("of"), F.col("block").alias("at"))
    planned = planned.join(carried, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")), "left").withColumn(
        "part", F.col("at").isNotNull()
    )
    draws = planned.withColumn("draws", F.col("rounds") + ((F.col("wanted") > 0) | F.col("part")).cast("int")).where("draws > 0")
    quotas = shard_quotas(draws.groupBy("source").agg(F.sum("draws").alias("draws")), shards, seed)
    ends = F.sum("quota").over(Window.partitionBy("source").orderBy("shard"))
    slots = (
        quotas.withColumn("end", ends)
        .where("quota > 0")
        .select("source", "shard", F.explode(F.sequence(F.col("end") - F.col("quota") + 1, F.col("end"))).alias("turn"))
    )
    turn = F.row_number().over(Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "block", "round"), "block", "round"))
    drawn = draws.select("source", "block", F.explode(F.sequence(F.lit(1), F.col("draws").cast("int"))).alias("round")).withColumn("turn", turn.cast("long"))
    places = (
        drawn.alias("a")
        .join(slots.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")) & (F.col("a.turn") == F.col("b.turn")))
        .groupBy("a.source", "a.block")
        .agg(F.sort_array(F.collect_list(F.struct("a.round", "b.shard"))).alias("draws"))
    )
    plan = (
        planned.select("source", "block", "source_size", "target", "rounds", "part")
        .alias("p")
        .join(places.alias("q"), F.col("p.source").eqNullSafe(F.col("q.source")) & (F.col("p.block") == F.col("q.block")), "left")
        .join(cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")) & (F.col("p.block") == F.col("c.block")), "left")
        .select("p.*", "q.draws", "c.chosen")
    )
    # In one struct, so that no column of the documents clashes with the plan's.
    plan = stored(plan, "mix-places").select(F.struct("*").alias("__plan"))

    spot = F.xxhash64(F.lit(seed), "doc_id", F.xxhash64(text))
    p = F.col("__plan")
    chosen = F.coalesce(F.array_contains(p["chosen"], F.col("__spot")), F.lit(False))
    last_round = F.when(p["part"] & ~chosen, p["rounds"]).otherwise(F.lit(MOST_REPEATS))
    kept = F.filter(p["draws"], lambda d: d["round"] <= last_round)
    mix = F.struct(
        F.col("__size").alias("size"),
        p["source_size"].alias("source_size"),
        p["target"].alias("target"),
        F.coalesce(F.transform(kept, lambda d: d["shard"]), F.array().cast("array<int>")).alias("places"),
    )
    rows = docs.drop("mix").withColumns({"__spot": spot, "__size": word_count(F.col(text))})
    same_block = F.col("source").eqNullSafe(p["source"]) & (F.pmod("__spot", F.lit(blocks)) == p["block"])
    return rows.join(plan, same_block).select(*[c for c in docs.columns if c != "mix"], mix.alias("mix"))


def mixed_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: a row for every time a document is drawn, ordered within its shard."""
    columns = [c for c in mixed.columns if c != "mix"]
    return (
        mixed.select(*columns, F.posexplode("mix.places").alias("__time", "__shard"))
        .withColumn("__order", F.xxhash64("__shard", "doc_id", "__time"))
        .repartition("__shard")
        .sortWithinPartitions("__shard", "__order")
        .select(*columns)
    )
