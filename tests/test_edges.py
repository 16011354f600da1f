"""Edge cases: overflowing figures, source column changes, cut-offs, ties."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from vintagepanel import schemas as S
from vintagepanel.operators.conform import conform
from vintagepanel.operators.yearstats import with_year_statistics
from vintagepanel.plans import jobs, views
from vintagepanel.sources import tables
from vintagepanel.sources.extract import read_extract

RAW = "load_date string, entity string, code string, year int, unemployment_total_pct double"
RUN = dt.datetime(2025, 5, 5, 5, 5, 5)


def _mart_rows(spark, rows):
    """Made-up stored mart rows from (entity, year, rate, release)."""
    out = []
    for i, (entity, year, rate, release) in enumerate(rows):
        out.append((i + 1, entity, None, year, rate, None, None, None, None, None, None, None, None,
                    release, None, None, None))
    return spark.createDataFrame(out, S.MART_SCHEMA)


def test_rate_of_thousand_loads_but_mart_refuses(spark, tmp_path):
    wh = jobs.Warehouse(str(tmp_path / "wh"))
    raw = spark.createDataFrame(
        [("2025-01-01", "Big", "BIG", 2020, 1000.0), ("2025-01-01", "Big", "BIG", 2021, 5.0)], RAW
    )
    assert jobs.load_release(spark, wh, raw, "2025-01-01", RUN).valid
    with pytest.raises(Exception):
        jobs.publish_mart(spark, wh, RUN)
    assert tables.latest_version_path(spark, wh.mart) is None


def test_extra_source_column_ignored_renamed_rate_fails(spark, tmp_path):
    extra = tmp_path / "extra.csv"
    extra.write_text(
        'Entity,Code,Year,"Unemployment, total (% of total labor force) (modeled ILO estimate)",Note\n'
        "A,AAA,2020,1.5,hello\n",
        encoding="utf-8",
    )
    assert [tuple(r) for r in read_extract(spark, str(extra)).collect()] == [("A", "AAA", 2020, 1.5)]
    renamed = tmp_path / "renamed.csv"
    renamed.write_text("Entity,Code,Year,Rate\nA,AAA,2020,1.5\n", encoding="utf-8")
    with pytest.raises(Exception):
        read_extract(spark, str(renamed)).collect()
    landed = spark.createDataFrame([("2025-01-01", "A", "AAA", 2020, 1.5, "x")], RAW + ", note string")
    assert conform(landed).columns == ["load_date", "entity", "code", "year", S.RATE]
    with pytest.raises(Exception):
        conform(landed.withColumnRenamed("unemployment_total_pct", "rate")).collect()


def test_trailing_cut_offs(spark):
    rel = dt.date(2025, 1, 1)
    rows = [("E", y, D("5.0"), rel) for y in (2009, 2010, 2014, 2015, 2020)]
    mart = _mart_rows(spark, rows)
    assert sorted(r.year for r in views.trailing_years_of(mart, 5).collect()) == [2015, 2020]
    assert sorted(r.year for r in views.trailing_years_of(mart, 10).collect()) == [2010, 2014, 2015, 2020]


def test_ties_at_the_cut_take_smaller_entities(spark):
    rel = dt.date(2025, 1, 1)
    rows = [(f"E{i:02d}", 2020, D("7.000000"), rel) for i in range(60)]
    top = views.top_latest(_mart_rows(spark, rows)).collect()
    assert [r.entity for r in top] == [f"E{i:02d}" for i in range(50)]
    best = views.top_entities(_mart_rows(spark, rows)).collect()
    assert [(r.entity, r.rank_position) for r in best] == [(f"E{i:02d}", i + 1) for i in range(15)]


def test_null_rate_sorts_first_in_top_view(spark):
    rel = dt.date(2025, 1, 1)
    top = views.top_latest(_mart_rows(spark, [("A", 2020, D("9.0"), rel), ("B", 2020, None, rel)])).collect()
    assert [r.entity for r in top] == ["B", "A"]


def test_near_half_mean_rounds_down(spark):
    many = spark.range(29_999).select(
        F.concat(F.lit("h"), F.col("id").cast("string")).alias("entity"),
        F.lit(2020).alias("year"),
        F.lit(D("5.005000")).cast(S.RATE_TYPE).alias(S.RATE),
    )
    one = spark.createDataFrame([("z", 2020, D("5.004999"))], "entity string, year int, unemployment_rate decimal(10,6)")
    out = with_year_statistics(many.unionByName(one))
    assert {r.global_avg_year for r in out.select("global_avg_year").distinct().collect()} == {D("5.00")}
