"""Tables read by name follow the warehouse; load reports are kept."""

import datetime as dt
from decimal import Decimal as D

import pytest

from vintagepanel.plans import jobs, names

HEADER = 'Entity,Code,Year,"Unemployment, total (% of total labor force) (modeled ILO estimate)"'
LAYERS = ("raw_names", "ods_names", "dm_names")


def _csv(path, rows):
    # Made-up extract rows for the test.
    path.write_text("\n".join([HEADER, *rows]) + "\n", encoding="utf-8")
    return str(path)


def _panel(spark, panel):
    rows = names.dashboard_panels(spark, LAYERS).where(f"panel = '{panel}'").collect()
    return sorted((r.label, r.year, r.rate, r.areas) for r in rows)


@pytest.fixture()
def warehouse(tmp_path):
    return jobs.Warehouse(str(tmp_path / "wh"))


def test_names_follow_each_release(spark, warehouse, tmp_path):
    first = _csv(tmp_path / "a.csv", ["Arden,ARD,2020,4", "Arden,ARD,2021,5", "Brevia,BRE,2021,10"])
    assert names.publish_release(spark, warehouse, first, "2025-01-01", dt.datetime(2025, 1, 2), LAYERS).valid
    assert _panel(spark, "kpis") == [("Brevia", 2021, D(10), 2)]
    assert _panel(spark, "global_trend") == [("World", 2020, D(4), 1), ("World", 2021, D("7.5"), 2)]
    assert _panel(spark, "top_latest") == [("Arden", 2021, D(5), None), ("Brevia", 2021, D(10), None)]
    assert _panel(spark, "category_stats") == [("Low", 2020, D(4), 1), ("Low", 2021, D(5), 1), ("Moderate", 2021, D(10), 1)]
    older = spark.table(f"{LAYERS[2]}.rate_mart")

    second = _csv(tmp_path / "b.csv", ["Arden,ARD,2021,6", "Corin,COR,2022,3"])
    assert names.publish_release(spark, warehouse, second, "2025-02-01", dt.datetime(2025, 2, 2), LAYERS).valid
    assert _panel(spark, "kpis") == [("Corin", 2022, D(3), 1)]
    assert spark.table(f"{LAYERS[1]}.rate_history").groupBy("load_date").count().count() == 2
    assert spark.table(f"{LAYERS[0]}.snapshots").where("load_date = '2025-02-01'").count() == 2
    assert older.count() == 3  # a reader that started before keeps its version

    # A release with a repeated key is rejected; everything still reads as before.
    before = {t.name: spark.table(t.name).count() for t in names.named_tables(spark, warehouse, LAYERS)[1:]}
    bad = _csv(tmp_path / "c.csv", ["Arden,ARD,2023,6", "Arden,ARD,2023,7"])
    assert not names.publish_release(spark, warehouse, bad, "2025-03-01", layers=LAYERS).valid
    assert {name: spark.table(name).count() for name in before} == before


def test_names_of_an_empty_warehouse_and_of_another_one(spark, warehouse, tmp_path):
    empty = {r.name.split(".")[1]: r.rows for r in names.ensure_tables(spark, warehouse, LAYERS).collect()}
    assert empty == dict.fromkeys(("snapshots", "rate_history", "rate_mart", "top_latest", "top_trends", "category_stats"), 0)
    other = jobs.Warehouse(str(tmp_path / "other"))
    release = _csv(tmp_path / "a.csv", ["Arden,ARD,2020,4"])
    names.publish_release(spark, other, release, "2025-01-01", layers=LAYERS)
    described = names.ensure_tables(spark, other, LAYERS)
    assert {r.rows for r in described.collect()} == {1}
    assert described.collect() == names.ensure_tables(spark, other, LAYERS).collect()


def test_reports_of_a_load_are_kept(spark, warehouse, tmp_path):
    release = _csv(tmp_path / "a.csv", ["Arden,ARD,2020,4", "Arden,ARD,2021,5", "Brevia,BRE,2021,", "Brevia,BRE,,1"])
    for day in (2, 3):
        jobs.run_release(spark, warehouse, release, "2025-01-01", dt.datetime(2025, 1, day))
    read = lambda name: jobs.read_report(spark, warehouse, name).drop("release", "run").collect()
    assert [tuple(r) for r in read("load_counts")] == [(dt.date(2025, 1, 1), 4, 3)]
    assert sorted((r.entity, r.years_count, r.avg_rate) for r in read("entity_stats")) == [("Arden", 2, D("4.5")), ("Brevia", 1, None)]
    assert [r.total_rows for r in read("extract_profile")] == [4]
    assert sorted((r.entity, r.year) for r in read("latest_rates")) == [("Arden", 2021), ("Brevia", 2021)]
