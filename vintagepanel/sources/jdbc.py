"""History through a relational database connection.

Reads are split into parallel ranges of a numeric column (``year`` by
default): Spark opens ``num_partitions`` connections, each reading one
stride of the range, so no single task pulls the whole table. Writes
append in parallel, one connection per partition, in batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintagepanel import schemas as S


def read_history_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    column: str = "year",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The history table read over JDBC in ``num_partitions`` ranges."""
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    ).select(*S.HISTORY_COLUMNS)


def append_history_jdbc(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10_000
) -> None:
    """Append history rows to a database table by column name."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.select(*S.HISTORY_COLUMNS).write.jdbc(url, table, mode="append", properties=props)
