"""A two-release example worked out by hand, run through the whole chain.

The rows are made up for the test. Release 1 covers every band edge, a
rank tie, a year gap, a NULL rate, year and code, and positive and
negative halves; release 2 withdraws a value, revises one, back-fills one
and repeats one unchanged.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from vintagepanel import schemas as S
from vintagepanel.plans import jobs, views
from vintagepanel.sources import tables

HEADER = 'Entity,Code,Year,"Unemployment, total (% of total labor force) (modeled ILO estimate)"'
RELEASE_1 = """Arden,ARD,2020,3.999999
Arden,ARD,2021,4.0
Arden,ARD,2023,4.0
Brevia,BRV,2020,8.0
Brevia,BRV,2021,12.0
Brevia,BRV,2023,11.995
Brevia,BRV,,5.0
"Corin, Rep.",COR,2020,20.0
"Corin, Rep.",COR,2021,
"Corin, Rep.",COR,2023,19.999999
World,,2020,8.0
World,,2021,6.125
World,,2023,6.12
"""
RELEASE_2 = """Arden,ARD,2023,
Brevia,BRV,2023,13.0
"Corin, Rep.",COR,2021,21.5
World,,2023,6.12
"""
RUN_1 = dt.datetime(2025, 1, 2, 3, 0, 0)
RUN_2 = dt.datetime(2025, 2, 2, 3, 0, 0)

NP = "No previous data"
# entity, year, release, rate, band, prev, change, trend, mean, diff, rank, pct
MART_1 = [
    ("Arden", 2020, 1, "3.999999", "Very Low", None, None, NP, "10.00", "-6.00", 4, "0.000"),
    ("Arden", 2021, 1, "4.000000", "Low", "4.00", "0.00", "Worsening", "7.38", "-3.38", 3, "0.000"),
    ("Arden", 2023, 1, "4.000000", "Low", "4.00", "0.00", "Stable", "10.53", "-6.53", 4, "0.000"),
    ("Brevia", 2020, 1, "8.000000", "Moderate", None, None, NP, "10.00", "-2.00", 2, "0.333"),
    ("Brevia", 2021, 1, "12.000000", "High", "8.00", "4.00", "Worsening", "7.38", "4.63", 1, "1.000"),
    ("Brevia", 2023, 1, "11.995000", "Moderate", "12.00", "-0.01", "Improving", "10.53", "1.47", 2, "0.667"),
    ("Corin, Rep.", 2020, 1, "20.000000", "Very High", None, None, NP, "10.00", "10.00", 1, "1.000"),
    ("Corin, Rep.", 2023, 1, "19.999999", "High", "20.00", "0.00", "Improving", "10.53", "9.47", 1, "1.000"),
    ("World", 2020, 1, "8.000000", "Moderate", None, None, NP, "10.00", "-2.00", 2, "0.333"),
    ("World", 2021, 1, "6.125000", "Low", "8.00", "-1.88", "Improving", "7.38", "-1.25", 2, "0.500"),
    ("World", 2023, 1, "6.120000", "Low", "6.13", "-0.01", "Improving", "10.53", "-4.41", 3, "0.333"),
]
MART_2_CHANGED = [
    ("Arden", 2021, 1, "4.000000", "Low", "4.00", "0.00", "Worsening", "10.91", "-6.91", 4, "0.000"),
    ("Arden", 2023, 1, "4.000000", "Low", "4.00", "0.00", "Stable", "10.78", "-6.78", 4, "0.000"),
    ("Brevia", 2021, 1, "12.000000", "High", "8.00", "4.00", "Worsening", "10.91", "1.09", 2, "0.667"),
    ("Brevia", 2023, 2, "13.000000", "High", "12.00", "1.00", "Worsening", "10.78", "2.22", 2, "0.667"),
    ("Corin, Rep.", 2021, 2, "21.500000", "Very High", "20.00", "1.50", "Worsening", "10.91", "10.59", 1, "1.000"),
    ("Corin, Rep.", 2023, 1, "19.999999", "High", "21.50", "-1.50", "Improving", "10.78", "9.22", 1, "1.000"),
    ("World", 2021, 1, "6.125000", "Low", "8.00", "-1.88", "Improving", "10.91", "-4.78", 3, "0.333"),
    ("World", 2023, 2, "6.120000", "Low", "6.13", "-0.01", "Improving", "10.78", "-4.66", 3, "0.333"),
]
RELEASE_DATES = {1: dt.date(2025, 1, 1), 2: dt.date(2025, 2, 1)}


def _expected(rows):
    out = set()
    for e, y, rel, rate, band, prev, chg, trend, mean, diff, rank, pct in rows:
        out.add(
            (e, y, RELEASE_DATES[rel], D(rate), band, prev and D(prev), chg and D(chg), trend,
             D(mean), D(diff), rank, D(pct))
        )
    return out


def _business(df):
    cols = ["entity", "year", "source_load_date", S.RATE, "unemployment_category", "prev_year_rate",
            "year_over_year_change", "trend_direction", "global_avg_year", "diff_from_global_avg",
            "rank_by_year", "percentile_by_year"]
    return {tuple(r) for r in df.select(*cols).collect()}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    for name, body in (("r1.csv", RELEASE_1), ("r2.csv", RELEASE_2)):
        (root / name).write_text(HEADER + "\n" + body, encoding="utf-8")
    return root, jobs.Warehouse(str(root / "wh"))


def test_two_releases_end_to_end(spark, warehouse):
    root, wh = warehouse
    landing = jobs.land_extract(spark, wh, str(root / "r1.csv"), "2025-01-01")
    profile = landing.profile.collect()[0]
    assert (profile.total_rows, profile.countries, profile.min_year, profile.max_year) == (13, 4, 2020, 2023)
    assert profile.avg_unemployment == pytest.approx(9.10)
    assert [r.entity for r in landing.latest.collect()] == ["Corin, Rep.", "Brevia", "World", "Arden"]

    first = jobs.load_release(spark, wh, landing.snapshot, "2025-01-01", RUN_1)
    assert first.valid and first.rows == 12
    counts = first.counts.collect()[0]
    assert (counts.total_rows, counts.inserted_rows) == (13, 12)
    stats = {r.entity: (r.years_count, r.avg_rate) for r in first.entities.collect()}
    assert stats == {
        "Arden": (3, D("4.00")),
        "Brevia": (3, D("10.67")),
        "Corin, Rep.": (3, D("20.00")),
        "World": (3, D("6.75")),
    }

    mart_1 = jobs.publish_mart(spark, wh, RUN_1)
    assert _business(mart_1) == _expected(MART_1)
    assert {r.code for r in mart_1.where("entity = 'World'").collect()} == {None}

    mart = tables.read_mart(spark, wh.mart)
    assert [r.entity for r in views.top_latest(mart).collect()] == ["Corin, Rep.", "Brevia", "World", "Arden"]
    trends = views.top_trends(mart, k=2).collect()
    assert sorted((r.entity, r.year) for r in trends) == [
        ("Brevia", 2020), ("Brevia", 2021), ("Brevia", 2023), ("Corin, Rep.", 2020), ("Corin, Rep.", 2023)
    ]
    cats = {(r.unemployment_category, r.year): r for r in views.category_stats(mart).collect()}
    assert len(cats) == 8
    low = cats[("Low", 2023)]
    assert (low.country_count, low.avg_rate, low.min_rate, low.max_rate) == (2, D("5.06"), D("4.000000"), D("6.120000"))
    kpi = views.kpis(mart).collect()[0]
    assert (kpi.world_avg, kpi.country_count, kpi.worst_entity, kpi.worst_rate) == (
        D("10.53"), 4, "Corin, Rep.", D("19.999999"))

    landing_2 = jobs.land_extract(spark, wh, str(root / "r2.csv"), "2025-02-01")
    second = jobs.load_release(spark, wh, landing_2.snapshot, "2025-02-01", RUN_2)
    assert second.valid
    stored = jobs.publish_mart(spark, wh, RUN_2)
    assert stored.count() == 14
    current = views.current_mart(stored)
    expected = {r for r in _expected(MART_1) if r[1] == 2020} | _expected(MART_2_CHANGED)
    assert _business(current) == expected
    touched = stored.where(F.col("dm_refresh_date") == F.lit(RUN_2.date()))
    assert touched.count() == 12
    stale = stored.where("source_load_date = DATE'2025-01-01' AND year = 2023 AND entity IN ('Brevia', 'World')")
    assert {r.dm_refresh_date for r in stale.collect()} == {RUN_1.date()}
    ids = [r.record_id for r in stored.collect()]
    assert len(set(ids)) == 14
    first_ids = {(r.entity, r.year): r.record_id for r in mart_1.collect()}
    kept = {(r.entity, r.year): r.record_id for r in stored.where("source_load_date = DATE'2025-01-01'").collect()}
    assert kept == first_ids
    assert min(r.record_id for r in stored.where("source_load_date = DATE'2025-02-01'").collect()) > max(first_ids.values())

    assert views.top_latest(stored).count() == 4
    literal = views.view_key_check(stored).collect()
    assert sorted((r.entity, r.year, r.n) for r in literal) == [("Brevia", 2023, 2), ("World", 2023, 2)]
    published = jobs.refresh_views(spark, wh)
    assert {r.view: r.rows for r in published.collect()}[S.TOP_VIEW] == 4
    with pytest.raises(jobs.RepeatedKeyError):
        jobs.refresh_views(spark, wh, current_only=False)
