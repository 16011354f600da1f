"""Yearly changes split into global, regional and local parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vintagepanel import schemas as S
from vintagepanel.functions.columns import MICRO, micro_units
from vintagepanel.operators.membership import covered_years


def yearly_changes(latest: DataFrame) -> DataFrame:
    """``entity``, ``year`` and ``change`` since the calendar year before, where both have a rate."""
    w = Window.partitionBy("entity").orderBy("year")
    follows = F.lag("year").over(w) == F.col("year") - 1
    changes = latest.select("entity", "year", F.when(follows, F.col(S.RATE) - F.lag(S.RATE).over(w)).alias("change"))
    return changes.where(F.col("change").isNotNull())


def change_components(latest: DataFrame, members: DataFrame) -> DataFrame:
    """Split the yearly change of each aggregate's member areas into three parts.

    ``world_part`` is the mean change of all areas in the year, ``region_part`` what
    the mean of the aggregate's members adds to it, ``own_part`` the rest. A member
    listed several times counts once a year; memberships of areas without a change in
    the year give no row.

    Means come from exact sums, so they don't depend on the order of rows.
    """
    changes = yearly_changes(latest)
    mean = F.sum(micro_units(F.col("change"))).cast("double") / F.count("change") / MICRO
    # One row a calendar year.
    world = F.broadcast(changes.groupBy("year").agg(mean.alias("world_part")))
    member_changes = covered_years(members, changes.withColumnRenamed("entity", "member_entity"), "change")
    region = member_changes.groupBy("aggregate_entity", "year").agg(mean.alias("region_mean"))
    change = F.col("change").cast("double")
    return (
        member_changes.join(region, ["aggregate_entity", "year"])
        .join(world, "year")
        .select(
            "aggregate_entity",
            "member_entity",
            "year",
            F.col("change").cast("decimal(11,6)").alias("change"),
            "world_part",
            (F.col("region_mean") - F.col("world_part")).alias("region_part"),
            (change - F.col("region_mean")).alias("own_part"),
        )
    )
