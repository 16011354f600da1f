"""The mart carried along release by release, handing on only what changed.

After each release the mart is computed from the newest versions, which are carried
along too (:mod:`vintagepanel.plans.panel`), and compared with the mart before. Every
version of the mart marks its rows with what the release changed, and holds the removed
ones once more. So the mart and its changes are written together or not at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagepanel import schemas as S
from vintagepanel.plans.jobs import LoadResult, Warehouse, load_release
from vintagepanel.plans.panel import mart_of, newest_panel
from vintagepanel.plans.upsert import partitioned_by_entity
from vintagepanel.sources import tables

KEY = ["entity", "year"]
#: Mart columns that a change can name.
FIGURES = [c for c in S.MART_BUSINESS_COLUMNS if c not in KEY]
CHANGE_COLUMNS = ["load_date", *KEY, "change", "changed_columns", *FIGURES]
_TYPES = {f.name: f.dataType for f in S.MART_SCHEMA.fields} | {
    "load_date": T.DateType(),
    "change": T.StringType(),
    "changed_columns": T.ArrayType(T.StringType()),
}
FEED_SCHEMA = T.StructType([T.StructField(c, _TYPES[c]) for c in CHANGE_COLUMNS])


def compared(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """All rows of two tables with one row a ``KEY``, with the new values and what differs.

    ``change`` is ``added``, ``removed``, ``changed`` or, for equal rows, NULL;
    ``changed_columns`` names what differs, in order, for changed rows.
    """
    before = old.select(*KEY, F.struct(*columns).alias("before"))
    after = new.select(*KEY, F.struct(*columns).alias("after"))
    both = before.join(after, KEY, "full_outer")
    differ = [F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in sorted(columns)]
    named = F.array_compact(F.array(*differ))
    change = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("after").isNull(), "removed")
        .when(F.size(named) > 0, "changed")
    )
    return both.select(
        *KEY,
        change.alias("change"),
        F.when(change == "changed", named).alias("changed_columns"),
        *[F.col(f"after.{c}").alias(c) for c in columns],
    )


class MartFeed:
    """The mart of one warehouse and its changes, under ``dm/feed``."""

    def __init__(self, spark: SparkSession, wh: Warehouse):
        self.spark, self.wh = spark, wh
        self.root = f"{wh.root}/dm/feed"

    def _computed(self) -> DataFrame:
        return mart_of(newest_panel(self.spark, self.wh.history, self.wh.panel))

    def mart(self) -> DataFrame:
        """The mart's business columns after the last release carried."""
        rows = tables.read_bucketed(self.spark, self.root, FEED_SCHEMA)
        return rows.where("change IS NULL OR change <> 'removed'").select(*S.MART_BUSINESS_COLUMNS)

    def changes(self) -> DataFrame:
        """All changes so far; applied in order of ``load_date`` they lead from the first mart to this one."""
        versions = tables.committed_folders(self.spark, self.root)
        return self.spark.read.schema(FEED_SCHEMA).parquet(*versions).where("change IS NOT NULL")

    def start(self) -> DataFrame:
        """Build the first mart from the whole history, without changes so far."""
        unchanged = [F.lit(None).cast(_TYPES[c]).alias(c) for c in ("load_date", "change", "changed_columns")]
        folder = tables.write_bucketed(self._computed().select("*", *unchanged).select(*CHANGE_COLUMNS), self.root)
        return self.spark.read.schema(FEED_SCHEMA).parquet(folder).select(*S.MART_BUSINESS_COLUMNS)

    def carry(self, raw: DataFrame, load_date: str, run_time: dt.datetime | None = None) -> LoadResult:
        """Load one landed release and hand on what it changes in the mart.

        A rejected release changes nothing and hands nothing on.
        """
        result = load_release(self.spark, self.wh, raw, load_date, run_time)
        if result.valid:
            rows = compared(self.mart(), self._computed(), FIGURES)
            rows = rows.withColumn("load_date", F.lit(load_date).cast("date")).select(*CHANGE_COLUMNS)
            with partitioned_by_entity(self.spark):
                tables.write_bucketed(rows, self.root)
        return result


def apply_changes(mart: DataFrame, changes: DataFrame) -> DataFrame:
    """A copy of the mart after changes; of several to one area-year the last counts."""
    last = changes.groupBy(*KEY).agg(F.max("load_date").alias("load_date"))
    last = changes.join(last, [*KEY, "load_date"])
    kept = mart.join(last, KEY, "left_anti").select(*mart.columns)
    return kept.unionByName(last.where("change <> 'removed'").select(*mart.columns))
