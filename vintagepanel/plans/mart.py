"""The analytical mart: one row per entity and year from the newest version.

Plan shape (see ``build_mart(...).explain()``):

* the history is shuffled **once** by ``entity``; the newest-version pick
  (window per entity and year) and the previous-year lookup (window per
  entity ordered by year) both run on that partitioning and on one sort;
* yearly mean, rank and percent rank come from
  :mod:`vintagepanel.operators.yearstats`: bucketed aggregates whose
  partitions are bounded however large a year is;
* labels and casts are narrow projections applied last, so every
  comparison uses unrounded values and each published decimal is rounded
  exactly once (half away from zero).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagepanel import schemas as S
from vintagepanel.functions import columns as C
from vintagepanel.operators.series import with_labels, with_previous
from vintagepanel.operators.versions import latest_version
from vintagepanel.operators.yearstats import with_year_means, with_year_statistics
from vintagepanel.session import checkpoint_root


def newest_with_previous(history: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Newest non-null versions with the unrounded previous rate ``prev_rate``."""
    return with_previous(latest_version(history, as_of))


def build_mart(history: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Compute the mart's business columns from the whole history.

    With ``as_of`` the computation only sees releases dated on or before
    it, which reproduces what a run at that release computed.

    The yearly ranks read the per-entity panel twice, so it is checkpointed
    to the session's checkpoint folder first: one pass over the history, and
    a lost executor does not force a recomputation.
    """
    panel = _checkpointed(with_labels(newest_with_previous(history, as_of)))
    return with_year_statistics(panel).select(*S.MART_BUSINESS_COLUMNS)


def previous_rate(history: DataFrame) -> DataFrame:
    """Newest versions with the entity's previous observed rate, unrounded."""
    return newest_with_previous(history).select(
        "entity", "year", S.RATE, F.col("prev_rate").alias("prev_year_rate")
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def newest_with_year_statistics(history: DataFrame) -> DataFrame:
    """Newest versions with published yearly mean, deviation, rank, percentile."""
    return with_year_statistics(_checkpointed(latest_version(history)))


def year_mean(history: DataFrame) -> DataFrame:
    """Newest versions with the unweighted mean rate of their year (2 dp)."""
    return with_year_means(_checkpointed(latest_version(history))).select("entity", "year", S.RATE, "global_avg_year")


def mean_deviation(history: DataFrame) -> DataFrame:
    """Newest versions with their distance from the year's exact mean (2 dp)."""
    return with_year_means(_checkpointed(latest_version(history))).select("entity", "year", S.RATE, "diff_from_global_avg")


def year_rank(history: DataFrame) -> DataFrame:
    """Newest versions ranked within their year, highest rate first."""
    return newest_with_year_statistics(history).select("entity", "year", S.RATE, "rank_by_year")


def year_percentile(history: DataFrame) -> DataFrame:
    """Newest versions with their percent rank within the year (3 dp)."""
    return newest_with_year_statistics(history).select("entity", "year", S.RATE, "percentile_by_year")


def rate_band(history: DataFrame) -> DataFrame:
    """Newest versions with their rate band."""
    newest = latest_version(history)
    return newest.select("entity", "year", S.RATE, C.band(F.col(S.RATE)).alias("unemployment_category"))


def trend_label(history: DataFrame) -> DataFrame:
    """Newest versions labelled against the previous observed year."""
    rows = newest_with_previous(history)
    return rows.select(
        "entity", "year", S.RATE, C.trend(F.col(S.RATE), F.col("prev_rate")).alias("trend_direction")
    )


def rate_change(history: DataFrame) -> DataFrame:
    """Newest versions with the change from the previous observed year (2 dp)."""
    rows = newest_with_previous(history)
    change = C.change(F.col(S.RATE), F.col("prev_rate")).cast(S.METRIC)
    return rows.select("entity", "year", S.RATE, change.alias("year_over_year_change"))
