"""Merging freshly computed mart rows into the stored mart.

The key is ``(entity, year, source_load_date)``:

* a computed row whose key is stored replaces the nine figure columns and
  keeps the stored ``code``, ``record_id`` and ``created_at``;
* a computed row with a new key is inserted with a new ``record_id``;
* a stored row matching nothing stays exactly as it was (nothing is
  deleted, so superseded versions remain as history).

Matches are detected with marker columns rather than ``coalesce`` so an
update may legitimately set a figure to NULL. The merge is one full outer
join on the key; the result is written as a new table version, never over
the table being read.

Record ids
----------
New ids must be unique, above every stored id and stable once assigned. An upsert
numbers inserted rows within each task of the write that stores them, so ids have
gaps but need no pass of their own. :func:`with_dense_ids` numbers rows without
gaps and without a global sort: the rows are checkpointed (fixing partitions and
row order), the size of every partition is counted, a running sum over those few
counts gives each partition its first id, and a row adds its position inside it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintagepanel import schemas as S
from vintagepanel.functions.columns import wall_clock
from vintagepanel.session import checkpoint_root

_IN_STORED = "__in_stored"
_IN_NEW = "__in_new"


def with_dense_ids(
    df: DataFrame, start: Column | int, name: str = "record_id", stable: bool = False
) -> DataFrame:
    """Number the rows of ``df`` ``start, start + 1, ...`` in a stable way.

    ``stable`` says that ``df`` already has fixed partitions and row order
    (narrow, deterministic steps over a checkpoint); otherwise it is
    checkpointed first.
    """
    if stable:
        fixed = df
    else:
        checkpoint_root(df.sparkSession)
        fixed = df.checkpoint(eager=True)
    pid = F.spark_partition_id()
    tagged = fixed.select(
        "*",
        pid.alias("__pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("__pos"),
    )
    sizes = fixed.groupBy(pid.alias("__pid")).agg(F.count(F.lit(1)).alias("__size"))
    # One row per partition of ``fixed``: this window is small by construction.
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    first = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), "__pid")
    return numbered.select(
        *df.columns, (first.cast("long") + F.col("__offset") + F.col("__pos")).alias(name)
    )


def next_id_after(stored: DataFrame) -> Column:
    """First free id above the stored ones (scalar subquery)."""
    return F.coalesce(stored.agg(F.max("record_id")).scalar(), F.lit(0)) + F.lit(1)


def new_keys(computed: DataFrame, stored: DataFrame) -> DataFrame:
    """Computed rows whose key is not stored yet."""
    return computed.join(stored.select(*S.MART_KEY), S.MART_KEY, "left_anti")


def assign_record_ids(computed: DataFrame, stored: DataFrame) -> DataFrame:
    """Ids for computed rows with a new key: unique and above every stored id."""
    fresh = new_keys(computed, stored).select(*S.MART_KEY)
    ids = with_dense_ids(fresh, next_id_after(stored))
    return ids.select("record_id", "entity", "year", "source_load_date")


@contextmanager
def partitioned_by_entity(spark: SparkSession) -> Iterator[None]:
    """Writes in this block join rows where they are if both sides are partitioned by entity.

    By default Spark shuffles both sides again by the whole key. An entity has few rows
    (one a year and version), so its rows fit together in one partition.
    """
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def mart_upsert(stored: DataFrame, computed: DataFrame, run_time: dt.datetime) -> DataFrame:
    """The stored mart after merging ``computed`` into it at ``run_time``.

    Write the result once and read it from there: that write gives the inserted
    rows their ids.
    """
    now = wall_clock(run_time)
    today = F.lit(run_time.date())
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in S.MART_COLUMNS], F.lit(True).alias(_IN_STORED))
    c = computed.select(*[F.col(c).alias(f"c_{c}") for c in S.MART_BUSINESS_COLUMNS], F.lit(True).alias(_IN_NEW))
    cond = [F.col(f"s_{k}") == F.col(f"c_{k}") for k in S.MART_KEY]
    joined = s.join(c, cond[0] & cond[1] & cond[2], "full_outer")
    in_stored = F.col(_IN_STORED).isNotNull()
    in_new = F.col(_IN_NEW).isNotNull()

    def pick(column: str) -> Column:
        if column in S.MART_KEY:
            return F.when(in_stored, F.col(f"s_{column}")).otherwise(F.col(f"c_{column}"))
        if column in S.MART_UPDATE_COLUMNS:
            return F.when(in_new, F.col(f"c_{column}")).otherwise(F.col(f"s_{column}"))
        if column == "code":
            return F.when(in_stored, F.col("s_code")).otherwise(F.col("c_code"))
        if column in ("dm_refresh_date",):
            return F.when(in_new, today).otherwise(F.col("s_dm_refresh_date"))
        if column == "updated_at":
            return F.when(in_new, now).otherwise(F.col("s_updated_at"))
        if column == "created_at":
            return F.when(in_stored, F.col("s_created_at")).otherwise(now)
        return F.col(f"s_{column}")

    # Ids above all stored ones, apart from one another by the task and the place in it.
    fresh_id = next_id_after(stored) + F.monotonically_increasing_id()
    record_id = F.when(in_stored, F.col("s_record_id")).otherwise(fresh_id).alias("record_id")
    return joined.select(record_id, *[pick(col).alias(col) for col in S.MART_COLUMNS if col != "record_id"])


def stamp_audit(mart: DataFrame, now: dt.datetime, updated: Column) -> DataFrame:
    """Audit columns of an upsert: refresh date and update time on every row,
    creation time on inserted rows (``updated`` marks the updated ones)."""
    ts = wall_clock(now)
    return mart.select(
        *[
            (
                F.lit(now.date()).alias(c)
                if c == "dm_refresh_date"
                else ts.alias(c)
                if c == "updated_at"
                else F.when(updated, F.col("created_at")).otherwise(ts).alias(c)
                if c == "created_at"
                else F.col(c)
            )
            for c in S.MART_COLUMNS
        ]
    )
