"""Reconcile the stored mart with what the history gives now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagepanel import schemas as S
from vintagepanel.operators.versions import latest_version


def stale_mart_rows(mart: DataFrame, history: DataFrame) -> DataFrame:
    """Stored rows that no longer hold the newest version of their key.

    ``reason`` is ``no_version`` when the history has no non-null value for
    the entity and year any more, ``superseded`` when a different release
    is now the newest.
    """
    newest = latest_version(history).select(
        "entity", "year", F.col("source_load_date").alias("newest_load_date")
    )
    joined = mart.join(newest, ["entity", "year"], "left")
    reason = F.when(F.col("newest_load_date").isNull(), F.lit("no_version")).when(
        F.col("newest_load_date") != F.col("source_load_date"), F.lit("superseded")
    )
    return joined.select(*S.MART_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def mart_drift(mart: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored rows whose figures differ from a fresh mart computation.

    Rows are matched on ``(entity, year, source_load_date)``; NULL equals
    NULL. ``changed_columns`` lists the differing columns in name order.
    """
    stored = mart.select("record_id", *S.MART_KEY, *[F.col(c).alias(f"s_{c}") for c in S.MART_UPDATE_COLUMNS])
    now = fresh.select(*S.MART_KEY, *[F.col(c).alias(f"f_{c}") for c in S.MART_UPDATE_COLUMNS])
    joined = stored.join(now, S.MART_KEY)
    flags = [
        F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"f_{c}")), F.lit(c)) for c in sorted(S.MART_UPDATE_COLUMNS)
    ]
    changed = F.array_compact(F.array(*flags))
    out = joined.select("record_id", "entity", "year", "source_load_date", changed.alias("changed_columns"))
    return out.where(F.size("changed_columns") > 0)
