"""The stored warehouse tables.

History
    Parquet partitioned by ``load_date``. A release is the unit of change:
    it is replaced whole (:func:`replace_release`), removed whole
    (:func:`delete_release`) or rows are appended (:func:`append_rows`).
    A replacement is staged first and then written with *dynamic* partition
    overwrite, so Spark moves the new files of that one date into place only
    when the write job commits; a failed write leaves the previous rows of
    the date where they were, and other dates are never touched. Emptying a
    date (zero new rows) uses a static overwrite of that date's folder,
    because a dynamic overwrite with no rows would leave the old ones.

Versioned tables (mart, views)
    Each write goes to a new ``version=NNNNNNNN`` folder; readers use the
    highest version whose write committed (Spark writes ``_SUCCESS`` last),
    so a reader never sees a half-written table and the previous version
    stays readable.

    A version can be bucketed by entity (:func:`write_bucketed`). The session that
    wrote it joins and groups it by entity without a shuffle; others read plain files.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagepanel import schemas as S
from vintagepanel.sources import files

_VERSION = "version="
#: Setting for the files that a task may hold open while it writes partitions.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def _date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


# ---------------------------------------------------------------- history


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history table, columns in table order."""
    return spark.read.schema(S.HISTORY_SCHEMA).parquet(path).select(*S.HISTORY_COLUMNS)


def by_release(rows: DataFrame, column: str = "load_date") -> DataFrame:
    """Group rows by release before a partitioned write.

    The ``rebalance`` hint lets adaptive execution cut the data into
    evenly sized tasks per release: a small release ends up in one file
    instead of one file per input task, and a release holding a large
    share of the rows is split over several tasks.
    """
    return rows.hint("rebalance", column)


def write_releases(rows: DataFrame, path: str, mode: str) -> None:
    """Write history rows into the folders of their release dates.

    ``mode`` "overwrite" replaces only the dates that ``rows`` hold. A task keeps one
    file open per release and writes rows as they come. By default Spark would first
    sort each task's rows by release, and so hold all of them in memory; now it only
    sorts what is left in a task with more than 64 releases.
    """
    conf = rows.sparkSession.conf
    before = conf.get(_OPEN_FILES)
    conf.set(_OPEN_FILES, "64")
    try:
        rows.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(path)
    finally:
        conf.set(_OPEN_FILES, before)


def create_history(rows: DataFrame, path: str) -> None:
    """Write a new history table from rows with the history columns."""
    write_releases(by_release(rows.select(*S.HISTORY_COLUMNS)), path, "errorifexists")


def append_rows(rows: DataFrame, path: str) -> None:
    """Insert rows by column name, keeping what the table already holds."""
    write_releases(by_release(rows.select(*S.HISTORY_COLUMNS)), path, "append")


def _partition_folder(path: str, load_date) -> str:
    return f"{path.rstrip('/')}/load_date={_date(load_date).isoformat()}"


def delete_release(spark: SparkSession, path: str, load_date) -> None:
    """Remove every row of one release date; an absent date changes nothing."""
    folder = _partition_folder(path, load_date)
    if not files.exists(spark, folder):
        return
    body = T.StructType([f for f in S.HISTORY_SCHEMA.fields if f.name != "load_date"])
    spark.createDataFrame([], body).write.mode("overwrite").parquet(folder)


def replace_release(spark: SparkSession, path: str, rows: DataFrame, load_date, staging: str) -> int:
    """Replace one release date with ``rows`` (already validated).

    The rows are first written to ``staging`` (a folder of this run), so
    the replacement reads a fixed copy and can be repeated from it. Returns
    the number of rows now held for the date.
    """
    day = _date(load_date)
    staged_rows = rows.select(F.lit(day).alias("load_date"), *[c for c in S.HISTORY_COLUMNS if c != "load_date"])
    staged_rows.write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(S.HISTORY_SCHEMA).parquet(staging).select(*S.HISTORY_COLUMNS)
    count = staged.count()
    if count == 0:
        delete_release(spark, path, day)
        return 0
    write_releases(staged, path, "overwrite")
    return count


# ------------------------------------------------------- versioned tables


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under ``root``, ascending."""
    out = []
    for name in files.child_folders(spark, root):
        if name.startswith(_VERSION) and files.exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(name[len(_VERSION):]))
    return sorted(out)


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version, or None."""
    versions = committed_versions(spark, root)
    return f"{root}/{_VERSION}{versions[-1]:08d}" if versions else None


def committed_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of all committed versions under ``root``, oldest first."""
    return [f"{root}/{_VERSION}{n:08d}" for n in committed_versions(spark, root)]


def _next_version(spark: SparkSession, root: str) -> str:
    taken = [int(n[len(_VERSION):]) for n in files.child_folders(spark, root) if n.startswith(_VERSION)]
    return f"{root}/{_VERSION}{(max(taken) + 1 if taken else 1):08d}"


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version under ``root``; returns its folder."""
    folder = _next_version(df.sparkSession, root)
    df.write.mode("errorifexists").parquet(folder)
    return folder


def bucket_count(spark: SparkSession) -> int:
    """Buckets of a table written now: as many as a shuffle has partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _bucketed_name(folder: str) -> str:
    return f"bucketed_{hashlib.sha256(folder.encode()).hexdigest()[:24]}"


def write_bucketed(df: DataFrame, root: str) -> str:
    """:func:`write_version` with all rows of an entity in one bucket, sorted by entity and year.

    Rows are expected to be partitioned by entity, or each task writes a file a bucket.
    The catalog keeps the layout of the newest version only; dropping the entry of the
    one before leaves its files.
    """
    spark = df.sparkSession
    before, folder = latest_version_path(spark, root), _next_version(spark, root)
    by_entity = df.write.bucketBy(bucket_count(spark), "entity").sortBy("entity", "year")
    by_entity.format("parquet").option("compression", "zstd").option("path", folder).saveAsTable(_bucketed_name(folder))
    if before is not None:
        spark.sql(f"DROP TABLE IF EXISTS {_bucketed_name(before)}")
    return folder


def read_bucketed(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest committed version, with its buckets where this session knows them."""
    name = _bucketed_name(latest_version_path(spark, root) or "")
    if spark.catalog.tableExists(name):
        return spark.table(name).select(*schema.names)
    return read_latest(spark, root, schema)


def read_latest(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest committed version of a versioned table."""
    folder = latest_version_path(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(folder)
    return df.select(*[f.name for f in schema.fields]) if schema is not None else df


def read_mart(spark: SparkSession, root: str) -> DataFrame:
    """The stored mart (newest committed version)."""
    return read_latest(spark, root, S.MART_SCHEMA)
