"""Per-micro-batch result folders written from ``foreachBatch``.

Every micro-batch writes its result to a new folder named after the batch
id plus a random suffix; nothing is overwritten. A batch that Spark
replays after a failure writes the same content again under another
suffix, so readers either take the newest committed batch (results that
are complete each time) or the distinct union of all committed batches
(results that accumulate). Both are unaffected by replays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vintagepanel.sources import files

_PREFIX = "b"


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    folder = f"{root}/{_PREFIX}{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """Committed batch folders under ``root``, oldest batch first."""
    names = [n for n in files.child_folders(spark, root) if n.startswith(_PREFIX)]
    return [f"{root}/{n}" for n in sorted(names) if files.exists(spark, f"{root}/{n}/_SUCCESS")]


def latest_batch(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest committed batch result (empty with ``schema`` if none)."""
    done = committed_batches(spark, root)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(done[-1])


def all_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Rows of every committed batch (duplicates from replays included)."""
    done = committed_batches(spark, root)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*done)
