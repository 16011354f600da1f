"""Rates adjusted so that every aggregate area's rate is the mean of its members'.

The least adjustment solves a linear system with one unknown, a correction, for each
aggregate and year. Two corrections are tied only where aggregates share an area, so
the system is sparse. It stays a table; conjugate gradients solve all years at once,
with one join and one aggregation a step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagepanel import schemas as S
from vintagepanel.operators.membership import covered_years
from vintagepanel.session import run_folder

#: Means may miss by this much, in percentage points.
TOLERANCE = 1e-9
MOST_STEPS = 500


def _weights(rates: DataFrame, members: DataFrame) -> DataFrame:
    """Each bound aggregate's rate minus its members' mean, as weights of areas' rates."""
    member_rates = covered_years(members, rates.withColumnRenamed("entity", "member_entity"), "rate")
    bound = rates.select(F.col("entity").alias("aggregate_entity"), "year")
    counts = member_rates.groupBy("aggregate_entity", "year").agg(F.count("*").alias("n")).join(bound, ["aggregate_entity", "year"])
    shares = member_rates.join(counts, ["aggregate_entity", "year"]).select(
        "aggregate_entity", "year", F.col("member_entity").alias("entity"), (-1 / F.col("n")).alias("weight")
    )
    own = counts.select("aggregate_entity", "year", F.col("aggregate_entity").alias("entity"), F.lit(1.0).alias("weight"))
    # An aggregate may be listed as its own member.
    return shares.unionByName(own).groupBy("aggregate_entity", "year", "entity").agg(F.sum("weight").alias("weight"))


def _corrections(system: DataFrame, misses: DataFrame, folder: str) -> DataFrame:
    """Solve ``system`` times ``x`` equals ``misses``; every step is a table under ``folder``.

    A lost executor costs a part of one step. Only sums over all rows reach the driver:
    merge joins keep small tables from being broadcast through it in every step.
    """
    spark = system.sparkSession
    key = ["aggregate_entity", "year"]
    state = misses.select(*key, F.lit(0.0).alias("x"), F.col("miss").alias("r"), F.col("miss").alias("p"))
    for step in range(MOST_STEPS):
        state.write.parquet(f"{folder}/state-{step}")
        state = spark.read.parquet(f"{folder}/state-{step}")
        onward = state.select(F.col("aggregate_entity").alias("other"), "year", "p")
        product = system.join(onward.hint("merge"), ["other", "year"]).groupBy(*key).agg(F.sum(F.col("value") * F.col("p")).alias("q"))
        product.write.parquet(f"{folder}/product-{step}")
        both = state.join(spark.read.parquet(f"{folder}/product-{step}").hint("merge"), key)
        total = lambda a, b: F.sum(F.col(a) * F.col(b)).alias(a + b)
        sums = both.agg(F.max(F.abs("r")).alias("worst"), total("r", "r"), total("p", "q"), total("r", "q"), total("q", "q")).first()
        if sums.worst is None or sums.worst <= TOLERANCE:
            return state.select(*key, "x")
        length = sums.rr / sums.pq
        left = max(sums.rr - 2 * length * sums.rq + length * length * sums.qq, 0.0)
        r = F.col("r") - length * F.col("q")
        state = both.select(*key, (F.col("x") + length * F.col("p")).alias("x"), r.alias("r"), (r + left / sums.rr * F.col("p")).alias("p"))
    raise RuntimeError(f"The aggregates' means still miss by {sums.worst} after {MOST_STEPS} steps")


def reconcile_aggregates(latest: DataFrame, members: DataFrame) -> DataFrame:
    """Change rates as little as possible so that aggregates equal their members' means.

    ``latest`` holds one rate per ``entity`` and ``year``. An aggregate with a rate is
    bound in a year in which a member has one too. ``adjusted_rate`` fulfils all bonds
    with the least sum of squared changes; areas without a bond keep their rate. A
    member listed several times counts once a year.
    """
    spark = latest.sparkSession
    folder = run_folder(spark, "reconcile-aggregates")
    latest.select("entity", "year", S.RATE, F.col(S.RATE).cast("double").alias("rate")).write.parquet(f"{folder}/rates")
    rates = spark.read.parquet(f"{folder}/rates")
    _weights(rates.select("entity", "year", "rate"), members).write.parquet(f"{folder}/weights")
    weights = spark.read.parquet(f"{folder}/weights")
    # Areas belong to few aggregates each, so few pairs of aggregates share one.
    other = weights.select("year", "entity", F.col("aggregate_entity").alias("other"), F.col("weight").alias("other_weight"))
    shared = weights.join(other, ["entity", "year"]).groupBy("aggregate_entity", "other", "year")
    shared.agg(F.sum(F.col("weight") * F.col("other_weight")).alias("value")).write.parquet(f"{folder}/system")
    misses = weights.join(rates, ["entity", "year"]).groupBy("aggregate_entity", "year").agg(F.sum(F.col("weight") * F.col("rate")).alias("miss"))
    corrections = _corrections(spark.read.parquet(f"{folder}/system"), misses, folder)
    moves = weights.join(corrections, ["aggregate_entity", "year"]).groupBy("entity", "year").agg(F.sum(F.col("weight") * F.col("x")).alias("move"))
    adjusted = F.col("rate") - F.coalesce("move", F.lit(0.0))
    return rates.join(moves, ["entity", "year"], "left").select("entity", "year", S.RATE, adjusted.alias("adjusted_rate"))
