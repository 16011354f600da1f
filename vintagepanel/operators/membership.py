"""Aggregate areas against the areas that they cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagepanel import schemas as S
from vintagepanel.functions import columns as C


def covered_years(members: DataFrame, yearly: DataFrame, value: str) -> DataFrame:
    """``value`` of every member area in each year that an aggregate covers it, once a year.

    ``yearly`` has ``member_entity``, ``year`` and ``value``, one row a member and year.
    """
    covered = (F.col("year") >= F.col("from_year")) & (F.col("to_year").isNull() | (F.col("year") <= F.col("to_year")))
    return (
        members.join(yearly, "member_entity")
        .where(covered)
        .groupBy("aggregate_entity", "member_entity", "year")
        .agg(F.first(value).alias(value))
    )


def aggregate_consistency(newest: DataFrame, members: DataFrame) -> DataFrame:
    """Compare each aggregate's yearly rate with the mean and range of its members.

    ``newest`` holds one non-null rate per entity and year. ``members`` gives the
    years of each membership, both ends included; an open end is NULL. A member
    listed several times counts once a year. Where no member reports a rate, the
    mean, the difference and the range check are NULL.
    """
    rates = newest.select("entity", "year", S.RATE)
    aggregates = members.select(F.col("aggregate_entity").alias("entity")).distinct()
    whole = rates.join(aggregates, "entity", "left_semi").withColumnRenamed("entity", "aggregate_entity")
    covered = (F.col("year") >= F.col("from_year")) & (F.col("to_year").isNull() | (F.col("year") <= F.col("to_year")))
    pairs = (
        whole.select("aggregate_entity", "year")
        .join(members, "aggregate_entity")
        .where(covered)
        .select("aggregate_entity", "year", "member_entity")
        .distinct()
    )
    member_rates = rates.select(F.col("entity").alias("member_entity"), "year", F.col(S.RATE).alias("member_rate"))
    figures = (
        pairs.join(member_rates, ["member_entity", "year"], "left")
        .groupBy("aggregate_entity", "year")
        .agg(
            F.count("member_entity").alias("member_count"),
            F.count("member_rate").alias("reporting_count"),
            F.sum(C.micro_units(F.col("member_rate"))).alias("total"),
            F.min("member_rate").alias("lowest"),
            F.max("member_rate").alias("highest"),
        )
    )
    n = F.col("reporting_count")
    reported = n > 0
    return whole.join(figures, ["aggregate_entity", "year"], "left").select(
        "aggregate_entity",
        "year",
        S.RATE,
        F.coalesce("member_count", F.lit(0)).cast("bigint").alias("member_count"),
        F.coalesce(n, F.lit(0)).cast("bigint").alias("reporting_count"),
        F.when(reported, C.decimal_mean(F.col("total"), n, type_name="decimal(10,2)")).alias("member_mean"),
        F.when(
            reported, C.mean_deviation_value(C.micro_units(F.col(S.RATE)), F.col("total"), n, type_name="decimal(10,2)")
        ).alias("difference"),
        F.when(reported, F.col(S.RATE).between(F.col("lowest"), F.col("highest"))).alias("within_range"),
    )


def regional_differences(newest: DataFrame, members: DataFrame) -> DataFrame:
    """Level and volatility of the rates of each aggregate's member areas.

    A member's level is its mean rate over the years of its memberships; its
    volatility is the mean absolute change from one observed year to the next, and
    undefined for a single year. ``members`` of the result counts the areas that have
    a level. Aggregates without any keep a row of NULLs.

    Rates are spread by member area up to the last step, so an aggregate that covers
    half of all areas is no hot key.
    """
    rates = newest.select(F.col("entity").alias("member_entity"), "year", F.col(S.RATE).alias("rate"))
    yearly = covered_years(members, rates, "rate")
    in_order = Window.partitionBy("aggregate_entity", "member_entity").orderBy("year")
    mean = lambda value: F.sum(value).cast("double") / F.count(value)
    by_member = (
        yearly.withColumn("step", F.abs(F.col("rate") - F.lag("rate").over(in_order)))
        .groupBy("aggregate_entity", "member_entity")
        .agg(mean("rate").alias("level"), F.when(F.count("step") > 0, F.sum("step").cast("double") / F.greatest(F.count("step"), F.lit(1))).alias("volatility"))
    )
    figures = by_member.groupBy("aggregate_entity").agg(
        F.count("level").alias("members"),
        F.avg("level").alias("mean_level"),
        F.min("level").alias("lowest_level"),
        F.max("level").alias("highest_level"),
        F.avg("volatility").alias("mean_volatility"),
        F.max("volatility").alias("highest_volatility"),
    )
    aggregates = members.select("aggregate_entity").distinct()
    return aggregates.join(figures, "aggregate_entity", "left").withColumn("members", F.coalesce("members", F.lit(0)).cast("bigint"))
