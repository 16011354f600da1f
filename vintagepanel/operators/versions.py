"""Version selection over the history and the stored mart.

A release re-delivers values, so the history holds several versions of an
observation ``(entity, year)``. The analysis uses the newest version that
carries a value: rows with a NULL rate are dropped *before* the newest
release is picked, so a withdrawn value falls back to an older one.

The pick is a ``row_number`` window per key ordered by release date
descending, after one hash exchange on the entity. A key has at most one
row per release, so no window partition grows with the number of
entities; a later window per entity (the previous year) reuses the same
partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagepanel import schemas as S

_RN = "__version_rank"


def _as_date(value: str | dt.date | None):
    if value is None:
        return None
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    return value


def drop_missing_rate(history: DataFrame) -> DataFrame:
    """History rows that carry a rate; nothing else is filtered."""
    return history.where(F.col(S.RATE).isNotNull())


def newest_rows(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Keep, per ``keys``, the row with the greatest ``version`` (all columns).

    Rows are hash-partitioned on the first key only (the entity), which
    also serves a later per-entity window without a second shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    spread = df.repartition(keys[0])
    return spread.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_version(history: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Newest non-null version per ``(entity, year)``.

    Returns ``entity, code, year, unemployment_rate, source_load_date``.
    With ``as_of`` only releases dated on or before it are considered,
    which rebuilds the panel as it was known at that release.
    """
    rows = drop_missing_rate(history)
    cutoff = _as_date(as_of)
    if cutoff is not None:
        rows = rows.where(F.col("load_date") <= F.lit(cutoff))
    rows = rows.select("entity", "code", "year", S.RATE, "load_date")
    return newest_rows(rows, ["entity", "year"], "load_date").select(
        "entity", "code", "year", S.RATE, F.col("load_date").alias("source_load_date")
    )


def current_mart(mart: DataFrame) -> DataFrame:
    """Newest stored mart version per ``(entity, year)``, columns as stored.

    Views read this instead of the raw mart so a superseded version is
    never shown; a stale row of a withdrawn release stays if it is still
    the newest stored version.
    """
    return newest_rows(mart, ["entity", "year"], "source_load_date")


def condense_history(history: DataFrame) -> DataFrame:
    """Validity periods of every observation, without the rows that repeat a value.

    Consecutive deliveries of one ``(entity, year)`` with equal code and rate form a
    period from ``valid_from`` up to, but not including, ``valid_to`` (NULL: still
    valid); ``deliveries`` counts its rows. A withdrawn value (NULL rate) leaves the
    older one in force. The panel known at a date D is the periods that contain D.

    All windows share one exchange, and only rows that start a period leave it.
    """
    rows = drop_missing_rate(history).select("entity", "code", "year", S.RATE, "load_date")
    key = Window.partitionBy("entity", "year")
    w = key.orderBy("load_date")
    same = F.lag(S.RATE).over(w).eqNullSafe(F.col(S.RATE)) & F.lag("code").over(w).eqNullSafe(F.col("code"))
    starts = rows.select("*", same.alias("same"), F.row_number().over(w).alias("at"), F.count("*").over(key).alias("rows")).where("NOT same")
    return starts.select(
        "entity",
        "code",
        "year",
        S.RATE,
        F.col("load_date").alias("valid_from"),
        F.lead("load_date").over(w).alias("valid_to"),
        (F.coalesce(F.lead("at").over(w), F.col("rows") + 1) - F.col("at")).cast("bigint").alias("deliveries"),
    )
