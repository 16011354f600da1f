"""Streaming jobs agree with their batch counterparts, across restarts."""

import datetime as dt

from conftest import data_dir, spark_rows
from pyspark.sql import functions as F

from vintagepanel import schemas as S
from vintagepanel.operators.checks import release_gate
from vintagepanel.operators.profiles import extract_profile
from vintagepanel.plans import jobs
from vintagepanel.sources import snapshots, tables
from vintagepanel.streaming.gate import ReleaseGateStream, ReleaseProfileStream
from vintagepanel.streaming.incremental import IncrementalReleaseLoader

RUN = dt.datetime(2025, 6, 30, 1, 2, 3)


def _raw(spark):
    return spark.read.parquet(f"{data_dir('odd')}/raw_extract.parquet")


def _arrive(df, folder, pieces):
    df.repartition(pieces).write.mode("append").parquet(folder)


def _sorted(df):
    return sorted(spark_rows(df)[1], key=str)


def test_gate_stream_with_restart_equals_batch(spark, tmp_path):
    raw = _raw(spark)
    landing = str(tmp_path / "landing")
    _arrive(raw.where("load_date <= '2025-02-01'"), landing, 4)
    ReleaseGateStream(spark, landing, str(tmp_path / "state"), max_files_per_trigger=1).run_available()
    _arrive(raw.where("load_date > '2025-02-01'"), landing, 3)
    # A release split over both rounds arrives partly after the restart.
    _arrive(raw.where("load_date = '2025-01-01'").limit(5), landing, 1)
    both = raw.unionByName(raw.where("load_date = '2025-01-01'").limit(5))
    verdicts = ReleaseGateStream(spark, landing, str(tmp_path / "state"), max_files_per_trigger=2).run_available()
    assert _sorted(verdicts) == _sorted(release_gate(both))


def test_profile_stream_with_restart_equals_batch(spark, tmp_path):
    raw = _raw(spark)
    landing = str(tmp_path / "landing")
    _arrive(raw.where("load_date >= '2025-04-01'"), landing, 3)
    ReleaseProfileStream(spark, landing, str(tmp_path / "state"), max_files_per_trigger=1).run_available()
    _arrive(raw.where("load_date < '2025-04-01'"), landing, 5)
    got = ReleaseProfileStream(spark, landing, str(tmp_path / "state"), max_files_per_trigger=2).run_available()
    want = extract_profile(raw)
    g = {r.load_date: r for r in got.collect()}
    w = {r.load_date: r for r in want.collect()}
    assert g.keys() == w.keys()
    for day, row in w.items():
        assert g[day][:5] == row[:5]
        assert abs(g[day].avg_unemployment - row.avg_unemployment) < 0.011


def _seeded(spark, root):
    wh = jobs.Warehouse(root)
    small = data_dir("sf0.001")
    jobs.seed_warehouse(
        wh, spark.read.parquet(f"{small}/rate_history.parquet"), spark.read.parquet(f"{small}/rate_mart.parquet")
    )
    return wh


def test_incremental_load_equals_sequential_loads(spark, tmp_path):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/raw_extract.parquet")
    dates = jobs.release_dates(raw)
    streamed = _seeded(spark, str(tmp_path / "streamed"))
    for day in dates[:3]:
        snapshots.write_snapshot(raw.where(F.col("load_date") == day), streamed.snapshots, day)
    IncrementalReleaseLoader(spark, streamed, upsert_mart=False).run_available()
    for day in dates[3:]:
        snapshots.write_snapshot(raw.where(F.col("load_date") == day), streamed.snapshots, day)
    loader = IncrementalReleaseLoader(spark, streamed, upsert_mart=False)
    final = loader.run_available()

    direct = _seeded(spark, str(tmp_path / "direct"))
    expected_rejected = []
    for day in dates:
        if not jobs.load_release(spark, direct, raw, day, RUN).valid:
            expected_rejected.append(day)
    want = tables.read_history(spark, direct.history).drop("created_at")
    assert _sorted(final.drop("created_at")) == _sorted(want)
    assert sorted(r.load_date for r in loader.rejected().collect()) == expected_rejected
    assert len(expected_rejected) >= 1
    # Nothing left to do: a third start handles no release twice.
    assert IncrementalReleaseLoader(spark, streamed, upsert_mart=False).pending() == []


def test_corrected_release_is_loaded_again(spark, tmp_path):
    # A made-up area whose rate is corrected after it was loaded.
    wh = jobs.Warehouse(str(tmp_path))
    day = "2025-02-01"
    for rate in (5.0, 6.0):
        row = spark.createDataFrame([(day, "Area", "A1", 2023, rate)], S.RAW_SCHEMA)
        snapshots.write_snapshot(row, wh.snapshots, day)
        history = IncrementalReleaseLoader(spark, wh).run_available()
        assert [float(r.unemployment_rate) for r in history.collect()] == [rate]
        mart = tables.read_mart(spark, wh.mart)
        assert [float(r.unemployment_rate) for r in mart.collect()] == [rate]
        assert IncrementalReleaseLoader(spark, wh).pending() == []


def test_rebuild_from_snapshots_round_trips_and_resumes(spark, tmp_path):
    history = spark.read.parquet(f"{data_dir('sf0.001')}/rate_history.parquet")
    landed = str(tmp_path / "landed")
    as_raw = history.select(
        F.date_format("load_date", "yyyy-MM-dd").alias("load_date"),
        "entity", "code", "year", F.col("unemployment_rate").cast("double").alias("unemployment_total_pct"),
    )
    snapshots.write_snapshots(as_raw, landed)
    wh = jobs.Warehouse(str(tmp_path / "wh"))
    rebuilt, progress = jobs.rebuild_history(spark, wh, landed, RUN, releases_per_pass=25)
    assert progress.where("NOT valid").count() == 0
    assert _sorted(rebuilt.drop("created_at")) == _sorted(history.drop("created_at"))
    again, _ = jobs.rebuild_history(spark, wh, landed, dt.datetime(2030, 1, 1))
    assert {r.created_at for r in again.select("created_at").distinct().collect()} == {RUN}


def test_rebuild_empties_the_date_of_a_release_without_years(spark, tmp_path):
    # Made-up rows: the landed release has no year, the old history has a row of its date.
    wh = jobs.Warehouse(str(tmp_path / "wh"))
    day = dt.date(2025, 2, 1)
    old = spark.createDataFrame([(day, "Area", "A1", 2023, None, RUN), (dt.date(2025, 1, 1), "Area", "A1", 2023, None, RUN)], S.HISTORY_SCHEMA)
    tables.create_history(old, wh.history)
    landed = spark.createDataFrame([(str(day), "Area", "A1", None, 5.0)], S.RAW_SCHEMA)
    snapshots.write_snapshot(landed, str(tmp_path / "landed"), str(day))
    rebuilt, _ = jobs.rebuild_history(spark, wh, str(tmp_path / "landed"), RUN)
    assert [r.load_date for r in rebuilt.collect()] == [dt.date(2025, 1, 1)]
