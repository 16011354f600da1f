"""Warehouse tables readable by name, without knowing a path.

Each stored table of a warehouse gets a catalog name:

``raw.snapshots``        landed releases, partitioned by release date
``ods.rate_history``     the history, partitioned by release date
``dm.rate_mart``         the stored mart
``dm.top_latest``, ``dm.top_trends``, ``dm.category_stats``  the dashboard views

The names are external tables over the warehouse's folders. A mart or view is
stored as one folder a version, so :func:`follow_warehouse` only has to point the
name at the newest one: readers see the old version or the new one, never a mix.
Nothing here writes or deletes rows.

Another Spark session that has read a name before may hold on to the old files
until it runs ``REFRESH TABLE`` or its ``spark.sql.metadataCacheTTLSeconds`` pass.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagepanel import schemas as S
from vintagepanel.plans import views
from vintagepanel.plans.jobs import LoadResult, Warehouse, refresh_views, run_release
from vintagepanel.sources import files, tables

#: Databases of landed releases, history and mart.
LAYERS = ("raw", "ods", "dm")


@dataclass(frozen=True)
class NamedTable:
    name: str
    folder: str
    schema: T.StructType
    comment: str
    partitioned: bool = False


def _newest(spark: SparkSession, root: str) -> str:
    """Folder of the newest version, or of the first one to come, which reads as empty."""
    return tables.latest_version_path(spark, root) or f"{root}/none-yet"


def named_tables(spark: SparkSession, wh: Warehouse, layers: tuple[str, str, str] = LAYERS) -> list[NamedTable]:
    """The names and what they stand for now."""
    raw, ods, dm = layers
    view = views.dashboard_views(spark.createDataFrame([], S.MART_SCHEMA))
    out = [
        NamedTable(f"{raw}.snapshots", wh.snapshots, S.RAW_SCHEMA, "Landed release extracts, as delivered.", True),
        NamedTable(f"{ods}.rate_history", wh.history, S.HISTORY_SCHEMA, "Loaded releases: one row per area, year and release date.", True),
        NamedTable(f"{dm}.rate_mart", _newest(spark, wh.mart), S.MART_SCHEMA, "Newest version per area and year with change, trend, mean, rank and band."),
    ]
    for name, stored, comment in (
        ("top_latest", S.TOP_VIEW, "Areas with the highest rates of the latest year."),
        ("top_trends", S.TRENDS_VIEW, "Recent yearly rates of the areas with the highest mean."),
        ("category_stats", S.CATEGORY_VIEW, "Areas and their rates by band and year."),
    ):
        out.append(NamedTable(f"{dm}.{name}", _newest(spark, wh.view(stored)), view[stored].schema, comment))
    return out


def _location(spark: SparkSession, name: str) -> str:
    """Folder that an external table reads."""
    facts = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    if facts.get("Type") != "EXTERNAL":
        raise ValueError(f"{name} holds rows of its own; choose other layers")
    return facts["Location"]


def _declare(spark: SparkSession, table: NamedTable) -> None:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields)
    partitions = "PARTITIONED BY (load_date) " if table.partitioned else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table.name} ({columns}) USING parquet {partitions}LOCATION '{table.folder}' COMMENT '{table.comment}'")


def follow_warehouse(spark: SparkSession, wh: Warehouse, layers: tuple[str, str, str] = LAYERS) -> list[NamedTable]:
    """Declare the names that are absent and let all of them serve the newest rows."""
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    out = named_tables(spark, wh, layers)
    for table in out:
        _declare(spark, table)
        moved = urlsplit(_location(spark, table.name)).path.rstrip("/") != urlsplit(table.folder).path.rstrip("/")
        if moved and table.partitioned:
            # The catalog keeps a folder a partition; those of another warehouse must go. Its files stay.
            spark.sql(f"DROP TABLE {table.name}")
            _declare(spark, table)
        elif moved:
            spark.sql(f"ALTER TABLE {table.name} SET LOCATION '{table.folder}'")
        if table.partitioned and files.exists(spark, table.folder):
            spark.sql(f"ALTER TABLE {table.name} RECOVER PARTITIONS")
        spark.sql(f"REFRESH TABLE {table.name}")
    return out


def ensure_tables(spark: SparkSession, wh: Warehouse, layers: tuple[str, str, str] = LAYERS) -> DataFrame:
    """Make the warehouse readable by name and describe each table.

    Returns ``name``, ``partition_columns``, ``columns``, ``comment`` and the number
    of ``rows`` that the name serves. Repeating the call changes nothing.
    """
    described = None
    for table in follow_warehouse(spark, wh, layers):
        row = spark.table(table.name).agg(F.count("*").alias("rows")).select(
            F.lit(table.name).alias("name"),
            F.lit("load_date" if table.partitioned else "").alias("partition_columns"),
            F.lit(len(table.schema.fields)).alias("columns"),
            F.lit(table.comment).alias("comment"),
            "rows",
        )
        described = row if described is None else described.union(row)
    return described


def publish_release(
    spark: SparkSession,
    wh: Warehouse,
    csv_path: str,
    load_date: str,
    run_time: dt.datetime | None = None,
    layers: tuple[str, str, str] = LAYERS,
) -> LoadResult:
    """Run one release end to end and let the names serve the warehouse after it.

    A rejected release changes no rows; the names then serve what was there before.
    """
    result, mart = run_release(spark, wh, csv_path, load_date, run_time)
    if mart is not None and tables.latest_version_path(spark, wh.view(S.TOP_VIEW)) is None:
        refresh_views(spark, wh)
    follow_warehouse(spark, wh, layers)
    return result


def dashboard_panels(spark: SparkSession, layers: tuple[str, str, str] = LAYERS) -> DataFrame:
    """What the dashboard shows, read through the names alone; one row a panel row.

    ``label`` is the area, rate band or ``World``; ``areas`` counts the areas behind
    a figure and is NULL for single areas.
    """
    dm = layers[2]
    mart = spark.table(f"{dm}.rate_mart")
    parts = [
        ("top_latest", spark.table(f"{dm}.top_latest"), F.col("entity"), S.RATE, None),
        ("top_trends", spark.table(f"{dm}.top_trends"), F.col("entity"), S.RATE, None),
        ("category_stats", spark.table(f"{dm}.category_stats"), F.col("unemployment_category"), "avg_rate", "country_count"),
        ("global_trend", views.global_trend(mart), F.lit("World"), "avg_rate", "country_count"),
        ("kpis", views.kpis(mart), F.col("worst_entity"), "worst_rate", "country_count"),
    ]
    out = None
    for panel, rows, label, rate, areas in parts:
        rows = rows.select(
            F.lit(panel).alias("panel"),
            label.alias("label"),
            "year",
            F.col(rate).cast(S.RATE_TYPE).alias("rate"),
            (F.col(areas) if areas else F.lit(None)).cast("bigint").alias("areas"),
        )
        out = rows if out is None else out.union(rows)
    return out
