"""Profiles of landed extracts and of the history, per release and entity.

All are hash aggregations with a map-side partial step, so a release that
holds a large share of the rows is combined inside each task before the
shuffle. Distinct counts are planned by Spark as a two-level aggregation
keyed by ``(release, entity)``, which spreads a large release too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagepanel import schemas as S
from vintagepanel.operators.yearstats import with_positions
from vintagepanel.functions.columns import decimal_mean, exact_mean, micro_units


def _date(value):
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def extract_profile(raw: DataFrame) -> DataFrame:
    """Per landed release: rows, distinct names, year range, mean rate (2 dp)."""
    rate = F.col(S.RAW_RATE)
    return raw.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("entity").alias("countries"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.round(F.avg(rate), 2).alias("avg_unemployment"),
    )


def latest_rates(raw: DataFrame, load_date: str) -> DataFrame:
    """Rates of one landed release's latest year, rounded, highest first."""
    rows = raw.where(F.col("load_date") == F.lit(load_date))
    top = rows.where(F.col("year") == rows.agg(F.max("year")).scalar())
    return top.select(
        "entity", "year", F.round(F.col(S.RAW_RATE), 2).alias(S.RATE)
    ).orderBy(F.col(S.RATE).desc_nulls_last(), "entity", "year")


def history_profile(history: DataFrame) -> DataFrame:
    """Per loaded release: rows, areas, year range, NULL rates, mean rate.

    Aggregated per ``(release, entity)`` first and per release second, so
    the distinct count needs no row expansion and a large release is
    combined inside the tasks.
    """
    rate = F.col(S.RATE)
    per_entity = history.groupBy("load_date", "entity").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.count_if(rate.isNull()).alias("nulls"),
        F.sum(micro_units(rate)).alias("micro"),
        F.count(rate).alias("rated"),
    )
    out = per_entity.groupBy("load_date").agg(
        F.sum("rows").alias("total_rows"),
        F.count("entity").alias("countries"),
        F.min("min_year").alias("min_year"),
        F.max("max_year").alias("max_year"),
        F.sum("nulls").alias("null_rates"),
        F.sum("micro").alias("micro"),
        F.sum("rated").alias("rated"),
    )
    return out.select(
        "load_date",
        "total_rows",
        "countries",
        "min_year",
        "max_year",
        "null_rates",
        decimal_mean(F.col("micro"), F.col("rated"), 2, "decimal(10,2)").alias("avg_rate"),
    )


def _entity_figures(rows: DataFrame, group: list[str]) -> DataFrame:
    return rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("years_count"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        exact_mean(F.col(S.RATE)).alias("avg_rate"),
    )


def entity_stats(history: DataFrame, load_date) -> DataFrame:
    """Per entity of one release: years delivered, year range, mean rate."""
    rows = history.where(F.col("load_date") == F.lit(_date(load_date)))
    return _entity_figures(rows, ["entity"]).orderBy("entity")


def entity_stats_all_releases(history: DataFrame) -> DataFrame:
    """:func:`entity_stats` for every release at once."""
    return _entity_figures(history, ["load_date", "entity"])


def load_counts(raw: DataFrame, history: DataFrame, load_date) -> DataFrame:
    """Rows of one release in the landed snapshot and in the history."""
    day = _date(load_date)
    landed = raw.where(F.col("load_date") == F.lit(day.isoformat())).agg(F.count(F.lit(1)).alias("total_rows"))
    loaded = history.where(F.col("load_date") == F.lit(day)).agg(F.count(F.lit(1)).alias("inserted_rows"))
    # Both sides are single-row aggregates.
    return landed.crossJoin(loaded).select(F.lit(day).alias("load_date"), "total_rows", "inserted_rows")


def latest_rates_history(history: DataFrame) -> DataFrame:
    """For every release, its rates in that release's latest year, ranked.

    ``position`` is 1 + the number of the release's latest-year rows with
    a higher rounded rate; NULL rates get no position. The ranking uses
    :func:`~vintagepanel.operators.yearstats.with_positions`, whose tasks are
    bounded however large a release is.
    """
    last_year = history.groupBy("load_date").agg(F.max("year").alias("year"))
    # One row per release: small enough to broadcast whatever the data size.
    rows = history.join(F.broadcast(last_year), ["load_date", "year"]).select(
        "load_date", "entity", "year", F.round(F.col(S.RATE), 2).cast("decimal(10,2)").alias(S.RATE)
    )
    ranked = with_positions(rows, ["load_date"], S.RATE)
    return ranked.select(
        "load_date",
        "entity",
        "year",
        S.RATE,
        F.when(F.col(S.RATE).isNotNull(), F.col("higher") + 1).cast("int").alias("position"),
    )


def approx_distinct_areas(history: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimated distinct areas per release, from one scan.

    A theta sketch per release is merged across tasks. It is exact up to
    ``2 ** log_entries`` areas (16,384) and within about 1 % beyond.
    """
    sketch = F.theta_sketch_agg("entity", log_entries)
    return history.groupBy("load_date").agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("areas_estimate"))


def approx_rate_quantiles(newest: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per year, approximate median and 90th percentile of the rates.

    Uses Spark's mergeable quantile sketch (``percentile_approx``), which
    returns values that occur in the data with a rank error of about
    ``1 / accuracy``.
    """
    q = F.percentile_approx(S.RATE, [0.5, 0.9], accuracy)
    out = newest.where(F.col(S.RATE).isNotNull()).groupBy("year").agg(q.alias("q"))
    return out.select(
        "year",
        F.col("q")[0].cast(S.RATE_TYPE).alias("p50"),
        F.col("q")[1].cast(S.RATE_TYPE).alias("p90"),
    )


__all__ = [
    "approx_distinct_areas",
    "approx_rate_quantiles",
    "entity_stats",
    "entity_stats_all_releases",
    "extract_profile",
    "history_profile",
    "latest_rates",
    "latest_rates_history",
    "load_counts",
]
