"""Per-entity series operators: the previous observation and derived labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagepanel import schemas as S
from vintagepanel.functions import columns as C


def with_previous(panel: DataFrame, name: str = "prev_rate", offset: int = 1) -> DataFrame:
    """Attach the entity's rate ``offset`` observations earlier.

    "Previous" is the previous *row* of the entity ordered by year, so a
    gap is not filled: 2023 follows 2021 when 2022 is missing.
    """
    w = Window.partitionBy("entity").orderBy("year")
    return panel.withColumn(name, F.lag(S.RATE, offset).over(w))


def with_labels(panel: DataFrame, prev: str = "prev_rate") -> DataFrame:
    """Band, rounded previous rate, change and trend from unrounded inputs."""
    rate, previous = F.col(S.RATE), F.col(prev)
    return panel.select(
        *panel.columns,
        C.band(rate).alias("unemployment_category"),
        previous.cast(S.METRIC).alias("prev_year_rate"),
        C.change(rate, previous).cast(S.METRIC).alias("year_over_year_change"),
        C.trend(rate, previous).alias("trend_direction"),
    )


def coverage_gaps(panel: DataFrame) -> DataFrame:
    """One row per year missing between two observed years of an entity.

    Columns ``entity, year, previous_year, next_year``: the missing year
    and the observed years around it. Built from the previous observed
    year per entity (a window on the entity) and a sequence over each gap,
    so nothing is collected per entity.
    """
    w = Window.partitionBy("entity").orderBy("year")
    steps = panel.select("entity", "year").withColumn("previous_year", F.lag("year").over(w))
    gaps = steps.where(F.col("year") - F.col("previous_year") > 1)
    return gaps.select(
        "entity",
        F.explode(F.sequence(F.col("previous_year") + 1, F.col("year") - 1)).alias("year"),
        "previous_year",
        F.col("year").alias("next_year"),
    )


def band_transitions(panel: DataFrame) -> DataFrame:
    """Per year, areas moving from each band to each band.

    Compares every observation's band with the band of the entity's
    previous observed year (gaps allowed, as for the previous rate) and
    counts ``(year, from_category, to_category)``; first observations have
    no previous band and are not counted. One window per entity, then a
    hash aggregation with a partial step.
    """
    w = Window.partitionBy("entity").orderBy("year")
    banded = panel.select("entity", "year", C.band(F.col(S.RATE)).alias("to_category"))
    moves = banded.withColumn("from_category", F.lag("to_category").over(w)).where(F.col("from_category").isNotNull())
    return moves.groupBy("year", "from_category", "to_category").agg(F.count(F.lit(1)).alias("areas"))


#: First and last year of each crisis; the last one is open.
CRISES = ((2008, 2019), (2020, None))


def crisis_recovery(panel: DataFrame) -> DataFrame:
    """How far each area's rate rose in a crisis, and when it was back.

    One row per entity and crisis with a rate in the year before it, ``base_rate``.
    The peak is the highest rate within the crisis's years (the earliest on ties);
    ``recovery_year`` is the first later one of these years with a rate at or below
    the base, NULL if there is none or the rate never rose. Years without a rate are
    skipped. ``panel`` holds one non-null rate per entity and year, so a group
    gathers one value a year at most.
    """
    year, rate = F.col("year"), F.col(S.RATE)
    roles = []
    for first, last in CRISES:
        inside = (year >= first) & (year <= last) if last else year >= first
        role = F.struct(F.lit(first).alias("crisis_year"), (year == first - 1).alias("before"))
        roles.append(F.when(inside | (year == first - 1), role))
    rows = panel.select("entity", "year", S.RATE, F.explode(F.array_compact(F.array(*roles))).alias("role")).select("*", "role.*")
    during = ~F.col("before")
    found = rows.groupBy("entity", "crisis_year").agg(
        F.max(F.when(F.col("before"), rate)).alias("base_rate"),
        F.max(F.when(during, F.struct(rate.alias("rate"), (-year).alias("back")))).alias("peak"),
        F.collect_list(F.when(during, F.struct("year", rate.alias("rate")))).alias("years"),
    )
    peak_year, rise = -F.col("peak.back"), F.col("peak.rate") - F.col("base_rate")
    back = F.filter("years", lambda y: (y["year"] > peak_year) & (y["rate"] <= F.col("base_rate")))
    return found.where("base_rate IS NOT NULL").select(
        "entity",
        "crisis_year",
        "base_rate",
        F.col("peak.rate").alias("peak_rate"),
        peak_year.alias("peak_year"),
        rise.alias("rise"),
        F.when(rise > 0, F.array_min(F.transform(back, lambda y: y["year"]))).alias("recovery_year"),
    )
