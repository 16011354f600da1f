"""Release reloads: validation gates the write, reruns are idempotent."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from vintagepanel import schemas as S
from vintagepanel.plans import jobs
from vintagepanel.sources import tables

RUN = dt.datetime(2025, 3, 1, 4, 5, 6)
RAW = "load_date string, entity string, code string, year int, unemployment_total_pct double"


def _history(spark):
    # Made-up history: two releases of two areas.
    rows = [
        (dt.date(2025, 1, 1), "Arden", "ARD", 2020, D("4.000000"), dt.datetime(2025, 1, 1)),
        (dt.date(2025, 1, 1), "Brevia", "BRV", 2020, D("8.000000"), dt.datetime(2025, 1, 1)),
        (dt.date(2025, 2, 1), "Arden", "ARD", 2020, D("4.500000"), dt.datetime(2025, 2, 1)),
    ]
    return spark.createDataFrame(rows, S.HISTORY_SCHEMA)


@pytest.fixture
def wh(spark, tmp_path):
    warehouse = jobs.Warehouse(str(tmp_path / "wh"))
    jobs.seed_warehouse(warehouse, _history(spark))
    return warehouse


def _rows(spark, wh):
    df = tables.read_history(spark, wh.history)
    return sorted(tuple(r) for r in df.drop("created_at").collect())


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_replace_release_is_idempotent_and_local(spark, wh):
    before_other = [r for r in _rows(spark, wh) if r[0] != dt.date(2025, 2, 1)]
    raw = _raw(spark, [
        ("2025-02-01", "Arden", "ARD", 2020, 4.25),
        ("2025-02-01", " Arden", None, 2021, None),  # blank-padded name is another area
        ("2025-02-01", "Brevia", "BRV", None, 9.0),  # no year: dropped
        ("2025-02-01", "Brevia", "BRV", 2021, 1.0000005),  # rounds half away to 1.000001
    ])
    for _ in range(2):
        result = jobs.load_release(spark, wh, raw, "2025-02-01", RUN)
        assert result.valid and result.rows == 3
    rows = _rows(spark, wh)
    assert [r for r in rows if r[0] != dt.date(2025, 2, 1)] == before_other
    new = sorted(r[1:] for r in rows if r[0] == dt.date(2025, 2, 1))
    assert new == [
        (" Arden", None, 2021, None),
        ("Arden", "ARD", 2020, D("4.250000")),
        ("Brevia", "BRV", 2021, D("1.000001")),
    ]
    stamped = tables.read_history(spark, wh.history).where("load_date = DATE'2025-02-01'")
    assert {r.created_at for r in stamped.collect()} == {RUN}


@pytest.mark.parametrize(
    "bad",
    [
        ("2025-02-01", "Arden", "ARD", 2020, 4.0),  # repeats (Arden, 2020)
        ("2025-02-01", None, "NUL", 2021, 4.0),
        ("2025-02-01", "Corin", "C" * 11, 2021, 4.0),
        ("2025-02-01", "Corin", "COR", 2021, 10000.0),
        ("2025-02-01", "x" * 256, "LNG", 2021, 4.0),
    ],
)
def test_invalid_release_leaves_history_unchanged(spark, wh, bad):
    before = _rows(spark, wh)
    raw = _raw(spark, [("2025-02-01", "Arden", "ARD", 2020, 4.1), bad])
    result = jobs.load_release(spark, wh, raw, "2025-02-01", RUN)
    assert not result.valid
    assert _rows(spark, wh) == before


def test_limits_are_inclusive(spark, wh):
    raw = _raw(spark, [
        ("2025-03-01", "é" * 255, "C" * 10, 2020, 9999.999999),
        ("2025-03-01", "Arden", None, 2020, -9999.9999994),
    ])
    assert jobs.load_release(spark, wh, raw, "2025-03-01", RUN).valid


def test_empty_release_empties_its_date(spark, wh):
    raw = _raw(spark, [("2025-02-01", "Arden", "ARD", None, 4.0)])
    result = jobs.load_release(spark, wh, raw, "2025-02-01", RUN)
    assert result.valid and result.rows == 0
    assert {r[0] for r in _rows(spark, wh)} == {dt.date(2025, 1, 1)}


def test_delete_release_and_absent_date(spark, wh):
    tables.delete_release(spark, wh.history, "2024-12-01")
    assert len(_rows(spark, wh)) == 3
    tables.delete_release(spark, wh.history, "2025-01-01")
    assert {r[0] for r in _rows(spark, wh)} == {dt.date(2025, 2, 1)}


def test_append_matches_columns_by_name(spark, wh):
    reordered = _history(spark).select("created_at", "year", "entity", "code", S.RATE, "load_date")
    tables.append_rows(reordered, wh.history)
    assert len(_rows(spark, wh)) == 6


def test_versioned_table_keeps_previous_version(spark, tmp_path):
    root = str(tmp_path / "versions")
    first = tables.write_version(spark.range(3), root)
    second = tables.write_version(spark.range(5), root)
    assert first.endswith("version=00000001") and second.endswith("version=00000002")
    assert tables.read_latest(spark, root).count() == 5
    assert spark.read.parquet(first).count() == 3
    assert tables.committed_versions(spark, root) == [1, 2]


def test_cast_refuses_overflow(spark):
    from vintagepanel.operators.conform import cast_to_history, conform

    raw = _raw(spark, [("2025-03-01", "A", "A", 2020, 10000.0)])
    with pytest.raises(Exception):
        cast_to_history(conform(raw)).collect()
    fine = _raw(spark, [("2025-03-01", "A", "A", 2020, 2.0000005), ("2025-03-01", "B", "B", 2020, -2.0000005)])
    got = [r[S.RATE] for r in cast_to_history(conform(fine)).orderBy("entity").collect()]
    assert got == [D("2.000001"), D("-2.000001")]


def test_releases_are_written_without_sorting_each_tasks_rows(spark, tmp_path, monkeypatch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, seen, write = spark.conf.get(setting), {}, DataFrameWriter.parquet

    def watched(self, path, *args, **kwargs):
        seen[path] = int(spark.conf.get(setting))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    # Made-up releases, more in one task than it may hold open files.
    days = [dt.date(2000 + k // 12, k % 12 + 1, 1) for k in range(150)]
    rows = [(day, f"area {k}", None, 2020, D(k), RUN) for day in days for k in range(3)]
    history = spark.createDataFrame(rows, S.HISTORY_SCHEMA).coalesce(1)
    for path, store in (("new", tables.create_history), ("new", tables.append_rows), ("plain", lambda df, path: tables.write_releases(df, path, "overwrite"))):
        path = str(tmp_path / path)
        store(history, path)
        assert seen.pop(path) > 1
        assert spark.conf.get(setting) == before
    assert sorted(map(tuple, tables.read_history(spark, str(tmp_path / "plain")).collect()), key=str) == sorted(rows, key=str)
    assert tables.read_history(spark, str(tmp_path / "new")).count() == 2 * len(rows)
    tables.replace_release(spark, str(tmp_path / "new"), history.where("load_date = '2000-01-01'"), "2000-01-01", str(tmp_path / "staged"))
    assert seen[str(tmp_path / "new")] > 1
    assert tables.read_history(spark, str(tmp_path / "new")).count() == 2 * len(rows) - 3
