"""Loading the sound rows of faulty releases, and keeping the others aside.

The monthly load refuses a release with a single faulty row. A salvage loads all
landed releases at once with the rows that can be trusted:

* rows without a year are dropped, as in every load;
* rows that break a column rule are quarantined with the rules they break;
* rows that are equal once rates are rounded count as one;
* where an area's year still has several rows, none can be trusted and all are
  quarantined as ``repeated_key``.

Quarantined rows stay as they were delivered. Every run stores its quarantine and
its report in a folder of its own; readers take each release's last run, so that a
rerun replaces what an earlier one found and never adds it again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagepanel import schemas as S
from vintagepanel.operators.checks import rule_conditions
from vintagepanel.operators.conform import conform, stamp_created
from vintagepanel.plans.jobs import Warehouse, release_dates, utc_now
from vintagepanel.sources import files, tables

REPEATED = "repeated_key"


def with_reasons(raw: DataFrame) -> DataFrame:
    """Landed rows with a year, and ``reasons``: the column rules that each breaks."""
    broken = [F.when(rule, F.lit(name)) for name, rule in rule_conditions().items()]
    return raw.where(F.col("year").isNotNull()).withColumn("reasons", F.array_compact(F.array(*broken)))


def sound_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows that break no column rule, with the history's types.

    Copies are combined inside each task, however many there are.
    """
    rows = conform(with_reasons(raw).where(F.size("reasons") == 0))
    typed = rows.select(F.to_date("load_date").alias("load_date"), "entity", "code", "year", F.col(S.RATE).cast(S.RATE_TYPE).alias(S.RATE))
    return typed.distinct()


def salvage_releases(spark: SparkSession, wh: Warehouse, raw: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Replace every landed release in the history by its sound rows.

    Returns one row per release: ``load_date``, rows ``delivered``, ``loaded``,
    ``merged`` (copies of loaded rows), ``dropped`` (without a year) and
    ``quarantined``. Releases that weren't delivered stay as they are.
    """
    run_time = run_time or utc_now()
    run = f"run={run_time:%Y-%m-%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staged = wh.staging("salvage")
    sound_rows(raw).write.parquet(f"{staged}/sound")
    sound = spark.read.parquet(f"{staged}/sound")
    key = ["load_date", "entity", "year"]
    sound.groupBy(*key).count().where("count > 1").select(*key).write.parquet(f"{staged}/repeated")
    repeated = spark.read.parquet(f"{staged}/repeated")
    loaded = sound.join(repeated, key, "left_anti")

    # Delivered rows keep their columns; a repeated key is one more reason.
    found = repeated.select(F.col("load_date").cast("string").alias("load_date"), "entity", "year", F.lit(REPEATED).alias("found"))
    judged = with_reasons(raw).join(found, key, "left")
    reasons = F.when((F.size("reasons") == 0) & F.col("found").isNotNull(), F.array("found")).otherwise(F.col("reasons"))
    aside = judged.select(*S.RAW_COLUMNS, reasons.alias("reasons")).where(F.size("reasons") > 0)
    aside.write.parquet(f"{wh.report('quarantine')}/{run}")
    aside = spark.read.parquet(f"{wh.report('quarantine')}/{run}")

    tables.write_releases(tables.by_release(stamp_created(loaded, run_time)), wh.history, "overwrite")
    per_release = raw.groupBy("load_date").agg(F.count("*").alias("delivered"), F.count_if(F.col("year").isNull()).alias("dropped"))
    counts = loaded.groupBy(F.col("load_date").cast("string").alias("load_date")).agg(F.count("*").alias("loaded"))
    per_release = per_release.join(counts, "load_date", "left")
    per_release = per_release.join(aside.groupBy("load_date").agg(F.count("*").alias("quarantined")), "load_date", "left").na.fill(0)
    merged = F.col("delivered") - F.col("loaded") - F.col("dropped") - F.col("quarantined")
    report = per_release.select("load_date", "delivered", "loaded", merged.alias("merged"), "dropped", "quarantined")
    report.write.parquet(f"{wh.report('salvage')}/{run}")
    report = spark.read.parquet(f"{wh.report('salvage')}/{run}")
    for day in release_dates(report.where("loaded = 0")):  # a write without rows leaves the old ones
        tables.delete_release(spark, wh.history, day)
    return report


def quarantine(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rows set aside by each release's last run, as delivered, with their ``reasons``."""
    if not files.exists(spark, wh.report("salvage")):
        return spark.createDataFrame([], S.RAW_SCHEMA).withColumn("reasons", F.array().cast("array<string>"))
    last = spark.read.parquet(wh.report("salvage")).groupBy("load_date").agg(F.max("run").alias("run"))
    return spark.read.parquet(wh.report("quarantine")).join(last, ["load_date", "run"], "left_semi").drop("run")
