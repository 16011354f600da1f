"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagepanel.session import run_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder that any Spark reader can open."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    Cuts the lineage: a lost executor costs the tasks it was running, never
    the steps that led to this table.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no model learns from.

    The fold comes from the CRC-32 of the id as text, so it never moves. A row
    without an id is not held out.
    """
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)) == 0, F.lit(False))


def labelled_sample(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents outside the held-out fold.

    Ids are taken in hash order, so the same labels give the same sample. An
    id that is labelled several times counts once, with its highest label.
    """
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )


_SENT_TO: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Give this library's source to the executors' Python, once an application.

    Executors then run its functions whether or not it is installed there.
    """
    context = spark.sparkContext
    if context.applicationId in _SENT_TO:
        return
    package = Path(__file__).resolve().parents[1]
    folder = tempfile.mkdtemp(prefix=f"{package.name}-source-")
    context.addPyFile(shutil.make_archive(f"{folder}/{package.name}", "zip", package.parent, package.name))
    _SENT_TO.add(context.applicationId)
