"""How releases revise the panel.

Each delivered value is compared with what was known just before its
release: the newest non-null value of the same observation among earlier
releases. One window per observation ``(entity, year)`` ordered by release
date gives that value for every row at once (``last(..., ignorenulls)``
over the preceding rows), so all releases are classified in a single
shuffle; an observation has at most one row per release, so the window
partitions stay small however large the history grows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagepanel import schemas as S
from vintagepanel.functions.columns import micro_units, round_ratio_half_away, scaled

NEW, REVISED, UNCHANGED, WITHDRAWN, EMPTY = "new", "revised", "unchanged", "withdrawn", "empty"


def _date(value):
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def with_known_before(history: DataFrame) -> DataFrame:
    """Attach ``old_rate``: the newest non-null rate of earlier releases."""
    before = (
        Window.partitionBy("entity", "year").orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    )
    return history.withColumn("old_rate", F.last(S.RATE, ignorenulls=True).over(before))


def _status(old, new):
    return (
        F.when(new.isNull() & old.isNull(), F.lit(EMPTY))
        .when(new.isNull(), F.lit(WITHDRAWN))
        .when(old.isNull(), F.lit(NEW))
        .when(new == old, F.lit(UNCHANGED))
        .otherwise(F.lit(REVISED))
    )


def classify(history: DataFrame) -> DataFrame:
    """Every history row with ``old_rate, new_rate, status, delta``."""
    rows = with_known_before(history)
    old, new = F.col("old_rate"), F.col(S.RATE)
    return rows.select(
        "load_date",
        "entity",
        "year",
        old.alias("old_rate"),
        new.alias("new_rate"),
        _status(old, new).alias("status"),
        (new - old).alias("delta"),
    )


def release_diff(history: DataFrame, load_date) -> DataFrame:
    """One release against everything known before it, per observation.

    Only the newest earlier value counts, so no window over the versions is needed.
    Rows are dealt out by area first: a release holds an observation once, so
    combining a task's rows before the shuffle would fill memory and save little.
    """
    day = F.lit(_date(load_date))
    rate, delivered = F.col(S.RATE), F.col("load_date") == day
    known = F.when((F.col("load_date") < day) & rate.isNotNull(), F.col("load_date"))
    pairs = (
        history.where(F.col("load_date") <= day)
        .select("load_date", "entity", "year", S.RATE)
        .repartition("entity")
        .groupBy("entity", "year")
        .agg(F.max_by(rate, known).alias("old_rate"), F.max(F.when(delivered, rate)).alias("new_rate"), F.bool_or(delivered).alias("delivered"))
        .where("delivered")
    )
    old, new = F.col("old_rate"), F.col("new_rate")
    return pairs.select("entity", "year", "old_rate", "new_rate", _status(old, new).alias("status"), (new - old).alias("delta"))


def revision_summary(history: DataFrame) -> DataFrame:
    """Per release after the first: counts per status and largest change."""
    first = history.agg(F.min("load_date")).scalar()
    rows = classify(history).where(F.col("load_date") > first)
    status = F.col("status")
    return rows.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(status == NEW).alias("new_count"),
        F.count_if(status == REVISED).alias("revised_count"),
        F.count_if(status == UNCHANGED).alias("unchanged_count"),
        F.count_if(status == WITHDRAWN).alias("withdrawn_count"),
        F.count_if(status == EMPTY).alias("empty_count"),
        F.max(F.abs("delta")).alias("max_abs_delta"),
    )


def revision_stats(history: DataFrame) -> DataFrame:
    """Per observation: versions, NULL versions, distinct values, first and
    last release, first and last non-null value and their spread.

    Two aggregation levels on one partitioning: rows are hashed once on
    ``(entity, year)``, grouped per distinct value, then per observation.
    """
    rate = F.col(S.RATE)
    per_value = (
        history.repartition("entity", "year")
        .groupBy("entity", "year", S.RATE)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("load_date").alias("first_seen"),
            F.max("load_date").alias("last_seen"),
        )
    )
    valued = rate.isNotNull()
    return per_value.groupBy("entity", "year").agg(
        F.sum("copies").alias("versions"),
        F.coalesce(F.sum(F.when(~valued, F.col("copies"))), F.lit(0)).alias("null_versions"),
        F.count(rate).alias("distinct_values"),
        F.min("first_seen").alias("first_load"),
        F.max("last_seen").alias("last_load"),
        F.min_by(rate, F.when(valued, F.col("first_seen"))).alias("first_rate"),
        F.max_by(rate, F.when(valued, F.col("last_seen"))).alias("last_rate"),
        (F.max(rate) - F.min(rate)).alias("spread"),
    )


def late_observations(history: DataFrame) -> DataFrame:
    """Observations first delivered after their entity's first release.

    ``later_years`` tells whether the entity already had a greater year in
    a release before the observation first arrived.
    """
    # One hash exchange on the entity serves the aggregation and the windows.
    first = history.repartition("entity").groupBy("entity", "year").agg(F.min("load_date").alias("first_load"))
    by_entity = Window.partitionBy("entity")
    later = Window.partitionBy("entity").orderBy(F.col("year").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rows = first.select(
        "entity",
        "year",
        "first_load",
        F.min("first_load").over(by_entity).alias("entity_first_load"),
        F.min("first_load").over(later).alias("later_first"),
    )
    return rows.where(F.col("first_load") > F.col("entity_first_load")).select(
        "entity",
        "year",
        "first_load",
        "entity_first_load",
        F.coalesce(F.col("later_first") < F.col("first_load"), F.lit(False)).alias("later_years"),
    )


def release_latency(history: DataFrame) -> DataFrame:
    """Per release: area-years it delivered first, and how late they came.

    The lag of an area-year is the number of whole months from the end of
    its year (1 January of the next year) to the release that first
    delivered it. One row per release that delivered at least one new
    area-year: ``first_deliveries``, ``min_lag_months``,
    ``max_lag_months`` and ``avg_lag_months`` (2 decimals, half away from
    zero). A hash aggregation per area-year, then one per release; rows are
    dealt out by area first, as in :func:`release_diff`.
    """
    dealt = history.select("load_date", "entity", "year").repartition("entity")
    firsts = dealt.groupBy("entity", "year").agg(F.min("load_date").alias("load_date"))
    lag = (F.year("load_date") - (F.col("year") + 1)) * 12 + F.month("load_date") - 1
    per_release = firsts.select("load_date", lag.alias("lag")).groupBy("load_date").agg(
        F.count(F.lit(1)).alias("first_deliveries"),
        F.min("lag").alias("min_lag_months"),
        F.max("lag").alias("max_lag_months"),
        F.sum("lag").alias("lag_total"),
    )
    avg = scaled(round_ratio_half_away(F.col("lag_total") * F.lit(100), F.col("first_deliveries")), 2, "decimal(10,2)")
    return per_release.select(
        "load_date",
        "first_deliveries",
        F.col("min_lag_months").cast("int").alias("min_lag_months"),
        F.col("max_lag_months").cast("int").alias("max_lag_months"),
        avg.alias("avg_lag_months"),
    )


def revision_by_age(history: DataFrame) -> DataFrame:
    """How values change with their age, to judge when figures settle.

    The age of a delivery is the number of earlier releases that already
    delivered the same area-year (0 for its first delivery). Per age from
    1 on: deliveries, how many were revised, unchanged, withdrawn, new
    again or empty, and the largest and mean absolute revision (exact mean
    of the revised values' changes, rounded half away from zero to six
    decimals). The age comes from the same per-observation window as the
    previous value, so no extra shuffle is needed.
    """
    before = Window.partitionBy("entity", "year").orderBy("load_date")
    aged = with_known_before(history).withColumn("age", F.row_number().over(before) - 1)
    old, new = F.col("old_rate"), F.col(S.RATE)
    rows = aged.where(F.col("age") >= 1).select("age", _status(old, new).alias("status"), F.abs(new - old).alias("change"))
    status = F.col("status")
    revised_change = F.when(status == REVISED, F.col("change"))
    out = rows.groupBy("age").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(status == REVISED).alias("revised_count"),
        F.count_if(status == UNCHANGED).alias("unchanged_count"),
        F.count_if(status == WITHDRAWN).alias("withdrawn_count"),
        F.count_if(status == NEW).alias("new_count"),
        F.count_if(status == EMPTY).alias("empty_count"),
        F.max(revised_change).alias("max_abs_revision"),
        F.sum(micro_units(revised_change)).alias("revision_micro"),
    )
    mean = F.when(
        F.col("revised_count") > 0,
        scaled(round_ratio_half_away(F.col("revision_micro"), F.col("revised_count")), 6, "decimal(11,6)"),
    )
    return out.select(
        F.col("age").cast("int").alias("age"),
        "deliveries",
        "revised_count",
        "unchanged_count",
        "withdrawn_count",
        "new_count",
        "empty_count",
        "max_abs_revision",
        mean.alias("mean_abs_revision"),
    )
