"""Whole runs: a release run twice equals once; replay equals step by step."""

import datetime as dt

from conftest import data_dir
from pyspark.sql import functions as F

from vintagepanel import schemas as S
from vintagepanel.plans import jobs
from vintagepanel.sources import tables

HEADER = 'Entity,Code,Year,"Unemployment, total (% of total labor force) (modeled ILO estimate)"'
BUSINESS = ["record_id", *S.MART_BUSINESS_COLUMNS]


def _seed(spark, root):
    small = data_dir("sf0.001")
    wh = jobs.Warehouse(root)
    jobs.seed_warehouse(
        wh, spark.read.parquet(f"{small}/rate_history.parquet"), spark.read.parquet(f"{small}/rate_mart.parquet")
    )
    return wh


def _csv(path, rows):
    # Made-up extract rows for the test.
    lines = [HEADER] + [f'"{e}",{c},{y},{r}' for e, c, y, r in rows]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_monthly_run_twice_equals_once(spark, tmp_path):
    wh = _seed(spark, str(tmp_path / "wh"))
    csv = _csv(tmp_path / "r.csv", [("Zeta, North", "ZZN", 2024, 5.5), ("Zeta, North", "ZZN", 2023, 6.25)])
    _, once = jobs.run_release(spark, wh, csv, "2025-07-01", dt.datetime(2025, 7, 2))
    once_rows = sorted(map(tuple, once.select(*BUSINESS).collect()), key=str)
    _, twice = jobs.run_release(spark, wh, csv, "2025-07-01", dt.datetime(2025, 7, 3))
    assert sorted(map(tuple, twice.select(*BUSINESS).collect()), key=str) == once_rows
    assert twice.where("entity = 'Zeta, North'").count() == 2
    views = {v: jobs.read_view(spark, wh, v).count() for v in (S.TOP_VIEW, S.TRENDS_VIEW, S.CATEGORY_VIEW)}
    # 2024 becomes the latest year, held by the new area alone.
    assert views[S.TOP_VIEW] == 1 and views[S.CATEGORY_VIEW] > 1


def test_invalid_run_changes_nothing(spark, tmp_path):
    wh = _seed(spark, str(tmp_path / "wh"))
    before_history = tables.read_history(spark, wh.history).count()
    before_mart = tables.latest_version_path(spark, wh.mart)
    csv = _csv(tmp_path / "bad.csv", [("Twice", "TW", 2024, 5.5), ("Twice", "TW", 2024, 6.0)])
    jobs.run_release(spark, wh, csv, "2025-07-01")
    assert tables.read_history(spark, wh.history).count() == before_history
    assert tables.latest_version_path(spark, wh.mart) == before_mart
    assert tables.latest_version_path(spark, wh.view(S.TOP_VIEW)) is None


def test_replay_equals_step_by_step(spark, tmp_path):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/raw_extract.parquet")
    run = dt.datetime(2025, 8, 1)
    replayed, results = jobs.replay_releases(spark, _seed(spark, str(tmp_path / "a")), raw, run)
    manual = _seed(spark, str(tmp_path / "b"))
    for day in sorted(r[0] for r in raw.select("load_date").distinct().collect()):
        if jobs.load_release(spark, manual, raw, day, run).valid:
            jobs.publish_mart(spark, manual, run)
    want = tables.read_mart(spark, manual.mart)
    cols = [c for c in S.MART_COLUMNS]
    assert sorted(map(tuple, replayed.select(*cols).collect()), key=str) == sorted(
        map(tuple, want.select(*cols).collect()), key=str
    )
    assert [r.valid for r in results].count(False) >= 1
    assert replayed.where(F.col("source_load_date") >= dt.date(2025, 1, 1)).count() > 0
