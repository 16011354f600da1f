"""From landed snapshot columns to the history table's names and types.

The schema is inferred at the edge (a landed snapshot keeps whatever the
source delivered) and fixed from the history on: the five loading
columns are picked by name, so an added source column is harmless and a
renamed one fails the load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagepanel import schemas as S
from vintagepanel.functions.columns import wall_clock


def conform(raw: DataFrame) -> DataFrame:
    """The five loading columns, the rate renamed to ``unemployment_rate``."""
    return raw.select(
        "load_date", "entity", "code", "year", F.col(f"`{S.RAW_RATE}`").alias(S.RATE)
    )


def drop_missing_year(rows: DataFrame) -> DataFrame:
    """Rows with a year: the only cleaning step of the load."""
    return rows.where(F.col("year").isNotNull())


def cast_to_history(rows: DataFrame) -> DataFrame:
    """Cast conformed rows to the history types.

    ``load_date`` becomes a date and the rate a ``DECIMAL(10,6)`` rounded
    half away from zero; under ANSI mode a rate that does not fit raises
    instead of turning NULL.
    """
    return rows.select(
        F.col("load_date").cast("date").alias("load_date"),
        "entity",
        "code",
        F.col("year").cast("int").alias("year"),
        F.col(S.RATE).cast(S.RATE_TYPE).alias(S.RATE),
    )


def release_rows(raw: DataFrame, load_date: str | dt.date) -> DataFrame:
    """Landed rows of one release, conformed, with a year, cast for loading."""
    day = load_date.isoformat() if isinstance(load_date, dt.date) else load_date
    rows = raw.where(F.col("load_date") == F.lit(day))
    return cast_to_history(drop_missing_year(conform(rows)))


def stamp_created(rows: DataFrame, run_time: dt.datetime) -> DataFrame:
    """History rows with ``created_at`` set to the run time."""
    return rows.select(*[c for c in S.HISTORY_COLUMNS if c != "created_at"], wall_clock(run_time).alias("created_at"))


def select_entities(raw: DataFrame, codes: str, separator: str = "~") -> DataFrame:
    """Rows whose code equals one of a ``~``-separated list (exact text)."""
    wanted = [c for c in codes.split(separator) if c != ""] if codes else []
    if not wanted:
        return raw.where(F.lit(False))
    return raw.where(F.col("code").isin(wanted))
