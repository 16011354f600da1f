"""Bucketed year statistics equal those of plain windows over each year."""

from decimal import Decimal

from conftest import spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from vintagepanel.operators.versions import latest_version
from vintagepanel.operators.yearstats import with_positions, with_year_means, with_year_statistics

PANEL = "entity string, year int, unemployment_rate decimal(10,6)"


def _rows(df):
    return sorted(spark_rows(df)[1], key=lambda r: (r[0], r[1]))


def test_ranks_equal_windows_over_the_history(spark, sf):
    newest = latest_version(spark.read.parquet(f"{sf}/rate_history.parquet")).cache()
    by_rate = Window.partitionBy("year").orderBy(F.desc("unemployment_rate"))
    want = newest.select("entity", "year", F.rank().over(by_rate).alias("rank"))
    assert _rows(with_year_statistics(newest).select("entity", "year", "rank_by_year")) == _rows(want)


def test_means_alone_equal_the_full_statistics(spark, sf):
    newest = latest_version(spark.read.parquet(f"{sf}/rate_history.parquet")).cache()
    columns = ["entity", "year", "global_avg_year", "diff_from_global_avg"]
    assert _rows(with_year_means(newest).select(columns)) == _rows(with_year_statistics(newest).select(columns))


def test_figures_of_built_rows(spark):
    # Made-up rows: ties, a bucket edge, negative and large rates, a year
    # with one row and a rate shared by many entities.
    rows = [
        ("a", 2020, Decimal("3.999999")),
        ("b", 2020, Decimal("4.000000")),
        ("c", 2020, Decimal("4.000000")),
        ("d", 2020, Decimal("-0.500000")),
        ("e", 2020, Decimal("149.999999")),
        ("f", 2021, Decimal("7.000000")),
    ] + [(f"h{i:03d}", 2022, Decimal("5.005000")) for i in range(40)] + [("z", 2022, Decimal("5.004999"))]
    panel = spark.createDataFrame(rows, PANEL)
    by_entity = {r[0]: r for r in _rows(with_year_statistics(panel))}
    # entity, year, rate, mean, deviation, rank, percentile
    assert by_entity["e"][5:] == (1, Decimal("1.000"))
    assert by_entity["b"][5:] == by_entity["c"][5:] == (2, Decimal("0.500"))
    assert by_entity["d"][5:] == (5, Decimal("0.000"))
    assert by_entity["f"][3:] == (Decimal("7.00"), Decimal("0.00"), 1, Decimal("0.000"))
    # 40 x 5.005 and one 5.004999: the exact mean rounds down to 5.00.
    assert by_entity["z"][3] == Decimal("5.00")


def test_positions_leave_nulls_unranked(spark):
    rows = [("a", 1, Decimal("1.0")), ("b", 1, None), ("c", 1, Decimal("2.0"))]
    df = spark.createDataFrame(rows, "entity string, load_date int, unemployment_rate decimal(10,6)")
    out = {r["entity"]: r for r in with_positions(df, ["load_date"], "unemployment_rate").collect()}
    assert out["a"]["higher"] == 1 and out["c"]["higher"] == 0
    assert out["b"]["higher"] is None
