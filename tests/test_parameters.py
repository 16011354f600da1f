"""Parameterised jobs checked for a second parameter value."""

import datetime as dt

import pytest
from conftest import assert_same_rows

from vintagepanel.operators import profiles, versions
from vintagepanel.plans import mart, views
from vintagepanel.sqlfiles import reference_sql


@pytest.fixture(scope="module")
def history(spark, sf):
    return spark.read.parquet(f"{sf}/rate_history.parquet")


def test_trailing_ten_years(history, sf):
    sql = reference_sql("trailing_years").replace("max(year) - 5", "max(year) - 10")
    assert_same_rows(views.trailing_years_of(history, 10), sql, sf)


def test_rows_of_redelivered_release(history, sf):
    from pyspark.sql import functions as F

    sql = reference_sql("rows_for_release").replace("2020-01-01", "2024-12-01")
    assert_same_rows(history.where(F.col("load_date") == dt.date(2024, 12, 1)), sql, sf)


def test_entity_stats_of_first_release(history, sf):
    sql = reference_sql("entity_stats").replace("2024-12-01", "2020-01-01")
    assert_same_rows(profiles.entity_stats(history, "2020-01-01"), sql, sf)


def test_history_as_of_latest_release(history, sf):
    sql = reference_sql("history_as_of").replace("2022-06-01", "2024-12-01")
    assert_same_rows(versions.latest_version(history, as_of="2024-12-01"), sql, sf)


def test_entity_stats_are_ordered(history):
    names = [r.entity for r in profiles.entity_stats(history, "2024-12-01").collect()]
    assert names == sorted(names)
