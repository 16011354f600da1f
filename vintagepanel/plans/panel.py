"""The newest versions of a warehouse's history, carried along from load to load.

The panel is stored together with the names of the history files it was picked from.
Files are never changed, only added or removed with their release. So where files were
only added since, the newest versions are those of the stored panel and the added
releases, and the rest of the history isn't read. Where files went away, as with a
replaced release, an older version may count again: the whole history is picked anew.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagepanel import schemas as S
from vintagepanel.operators.series import with_labels, with_previous
from vintagepanel.operators.versions import drop_missing_rate, latest_version
from vintagepanel.operators.yearstats import with_year_statistics
from vintagepanel.sources import files, tables

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField(S.RATE, S.RATE_TYPE),
        T.StructField("source_load_date", T.DateType()),
    ]
)
_RELEASE = re.compile(r"/load_date=(\d{4}-\d\d-\d\d)/[^/]*$")


def _picked_from(folder: str) -> str:
    """Where the names of the history files behind one version of the panel are kept."""
    root, version = folder.rsplit("/", 1)
    return f"{root}_files/{version}"


def _added_releases(spark: SparkSession, root: str, now: list[str]) -> list[str] | None:
    """Releases with files that the stored panel doesn't know; None if it can't be carried on."""
    folder = tables.latest_version_path(spark, root)
    if folder is None or not files.exists(spark, f"{_picked_from(folder)}/_SUCCESS"):
        return None
    known = {r.file for r in spark.read.schema("file string").parquet(_picked_from(folder)).collect()}  # one row a file
    releases = [_RELEASE.search(f) for f in set(now) - known]
    if known - set(now) or not all(releases):
        return None
    return sorted({r.group(1) for r in releases})


def newest_panel(spark: SparkSession, history_path: str, root: str) -> DataFrame:
    """Newest non-null version per area and year of the stored history, as a table under ``root``."""
    history = tables.read_history(spark, history_path)
    now = history.inputFiles()
    added = _added_releases(spark, root, now)
    if added is None:
        panel = latest_version(history)
    elif added:
        rows = drop_missing_rate(history.where(F.col("load_date").cast("string").isin(added)))
        rows = rows.withColumnRenamed("load_date", "source_load_date").select(*PANEL_SCHEMA.names)
        # Dealt out like the stored panel, which then stays where it is.
        rows = rows.repartition(tables.bucket_count(spark), "entity")
        newest_first = Window.partitionBy("entity", "year").orderBy(F.desc("source_load_date"))
        both = tables.read_bucketed(spark, root, PANEL_SCHEMA).union(rows)
        panel = both.withColumn("__at", F.row_number().over(newest_first)).where("__at = 1").drop("__at")
    if added is None or added:
        folder = tables.write_bucketed(panel, root)
        spark.createDataFrame([(f,) for f in now], "file string").coalesce(1).write.parquet(_picked_from(folder))
    return tables.read_bucketed(spark, root, PANEL_SCHEMA)


def mart_of(panel: DataFrame) -> DataFrame:
    """The mart's business columns from the newest versions.

    Figures of a year come first and those of an area last, so that labels needn't be
    shuffled and the rows stay partitioned by entity, as the stored mart is.
    """
    return with_labels(with_previous(with_year_statistics(panel))).select(*S.MART_BUSINESS_COLUMNS)
