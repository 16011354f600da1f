"""Reading source CSV extracts.

The extract has a header line (``Entity, Code, Year`` and the long rate
header, which itself contains commas); names may contain commas and
quotes, written RFC-4180 style with quotes doubled. Every field is read as
text and the four known fields are then picked by header name and cast,
so an extra source column is ignored, a renamed one fails, and a file
holding only the header still yields the four typed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagepanel import schemas as S


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Typed source rows ``entity, code, year, unemployment_total_pct``."""
    text = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    if not text.columns:
        # A header-only file keeps its header as columns; an empty file has none.
        schema = T.StructType([T.StructField(h, T.StringType()) for h in S.SOURCE_HEADER])
        text = spark.createDataFrame([], schema)
    return text.select(
        F.col(f"`{S.SOURCE_ENTITY}`").alias("entity"),
        F.col(f"`{S.SOURCE_CODE}`").alias("code"),
        F.col(f"`{S.SOURCE_YEAR}`").cast("int").alias("year"),
        F.col(f"`{S.SOURCE_RATE}`").cast("double").alias(S.RAW_RATE),
    )
