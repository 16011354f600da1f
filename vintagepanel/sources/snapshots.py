"""Landing release extracts as dated raw snapshots.

A snapshot is a GZIP Parquet folder named ``load_date=YYYY-MM-DD`` under a
snapshot root, holding the source columns exactly as delivered; the
release date is the folder name (a partition value), placed first when
read back. Rewriting a date replaces that folder only, so a rerun of the
same release leaves one copy.

Reading a single dated folder with ``basePath`` set lets Spark prune every
other release before listing files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_COMPRESSION = "gzip"


def stamp_load_date(df: DataFrame, load_date: str) -> DataFrame:
    """Put the release date, as ``YYYY-MM-DD`` text, before all columns."""
    return df.select(F.lit(load_date).alias("load_date"), *[F.col(f"`{c}`") for c in df.columns])


def snapshot_folder(root: str, load_date: str) -> str:
    return f"{root.rstrip('/')}/load_date={load_date}"


def write_snapshot(df: DataFrame, root: str, load_date: str) -> str:
    """Write one release (rows of ``load_date``) as its dated folder."""
    folder = snapshot_folder(root, load_date)
    body = df.drop("load_date") if "load_date" in df.columns else df
    body.write.mode("overwrite").option("compression", SNAPSHOT_COMPRESSION).parquet(folder)
    return folder


def write_snapshots(df: DataFrame, root: str) -> None:
    """Write every release of ``df`` to its own dated folder.

    Dynamic partition overwrite replaces the folders of the dates present
    and leaves every other release alone.
    """
    (
        df.hint("rebalance", "load_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", SNAPSHOT_COMPRESSION)
        .partitionBy("load_date")
        .parquet(root)
    )


def _release_text_first(df: DataFrame) -> DataFrame:
    rest = [F.col(f"`{c}`") for c in df.columns if c != "load_date"]
    return df.select(F.col("load_date").cast("string").alias("load_date"), *rest)


def read_snapshot(spark: SparkSession, root: str, load_date: str) -> DataFrame:
    """Exactly the rows of one dated snapshot, ``load_date`` as text first."""
    df = spark.read.option("basePath", root).parquet(snapshot_folder(root, load_date))
    return _release_text_first(df)


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every landed release under ``root``."""
    return _release_text_first(spark.read.parquet(root))


def snapshot_dates(spark: SparkSession, root: str) -> list[str]:
    """Release dates landed under ``root``, ascending."""
    from vintagepanel.sources.files import child_folders

    prefix = "load_date="
    return sorted(name[len(prefix):] for name in child_folders(spark, root) if name.startswith(prefix))


__all__ = [
    "read_snapshot",
    "read_snapshots",
    "snapshot_dates",
    "stamp_load_date",
    "write_snapshot",
    "write_snapshots",
]
