"""The stored newest versions follow the history without reading it all again."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from vintagepanel import schemas as S
from vintagepanel.operators.versions import latest_version
from vintagepanel.plans import jobs
from vintagepanel.plans.changes import MartFeed
from vintagepanel.plans.mart import build_mart
from vintagepanel.plans.panel import newest_panel
from vintagepanel.sources import tables

RUN = dt.datetime(2024, 5, 1)


def _release(spark, day, areas, rate):
    """Made-up landed rows: three years of every area, some without a rate."""
    rows = spark.range(areas * 3).select(
        F.lit(day).alias("load_date"),
        F.concat(F.lit("Area "), F.floor(F.col("id") / 3).cast("string")).alias("entity"),
        F.lit("AR").alias("code"),
        (F.col("id") % 3 + 2020).cast("double").alias("year"),
        F.when(F.col("id") % 7 != 0, F.col("id") % 11 + F.lit(rate)).cast("double").alias(S.RAW_RATE),
    )
    return rows


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _spoil(wh, day):
    """Make the stored files of a release unreadable, for the test only."""
    for path in glob.glob(f"{wh.history}/load_date={day}/*.parquet"):
        with open(path, "wb") as file:
            file.write(b"spoilt")


def _loaded(spark, root):
    wh = jobs.Warehouse(root)
    tables.create_history(spark.createDataFrame([], S.HISTORY_SCHEMA), wh.history)
    assert jobs.load_release(spark, wh, _release(spark, "2024-01-01", 60, 1.5), "2024-01-01", RUN).valid
    return wh


def test_publishing_reads_only_releases_loaded_since(spark, tmp_path):
    wh = _loaded(spark, str(tmp_path))
    jobs.publish_mart(spark, wh, RUN)
    jobs.load_release(spark, wh, _release(spark, "2024-02-01", 40, 2.5), "2024-02-01", RUN)
    want = _rows(build_mart(tables.read_history(spark, wh.history)))
    _spoil(wh, "2024-01-01")
    mart = jobs.publish_mart(spark, wh, dt.datetime(2024, 6, 1))
    now = mart.where(F.col("updated_at") == dt.datetime(2024, 6, 1))
    assert _rows(now.select(*S.MART_BUSINESS_COLUMNS)) == want


def test_feed_reads_only_releases_loaded_since(spark, tmp_path):
    later = _release(spark, "2024-02-01", 40, 2.5)
    whole = _loaded(spark, str(tmp_path / "whole"))
    jobs.load_release(spark, whole, later, "2024-02-01", RUN)
    wh = _loaded(spark, str(tmp_path / "carried"))
    feed = MartFeed(spark, wh)
    feed.start()
    _spoil(wh, "2024-01-01")
    assert feed.carry(later, "2024-02-01", RUN).valid
    assert _rows(feed.mart()) == _rows(build_mart(tables.read_history(spark, whole.history)))


def test_older_versions_count_again_after_a_release_is_replaced(spark, tmp_path):
    wh = _loaded(spark, str(tmp_path))
    for areas in (40, 20, 0):
        jobs.load_release(spark, wh, _release(spark, "2024-02-01", areas, 2.5 + areas), "2024-02-01", RUN)
        panel = newest_panel(spark, wh.history, wh.panel)
        assert _rows(panel) == _rows(latest_version(tables.read_history(spark, wh.history)))
        assert panel.where("source_load_date > '2024-01-01'").isEmpty() == (areas == 0)
    # A late release doesn't hide newer ones.
    jobs.load_release(spark, wh, _release(spark, "2023-12-01", 70, 9.5), "2023-12-01", RUN)
    panel = newest_panel(spark, wh.history, wh.panel)
    assert _rows(panel) == _rows(latest_version(tables.read_history(spark, wh.history)))
