"""Approximate statistics stay within their stated error."""

import pytest

from conftest import data_dir
from pyspark.sql import functions as F

from vintagepanel.operators.profiles import approx_distinct_areas, approx_rate_quantiles
from vintagepanel.operators.versions import latest_version


def test_distinct_areas_within_five_percent_and_exact_when_small(spark):
    for scale in ("sf0.001", "sf0.1"):
        history = spark.read.parquet(f"{data_dir(scale)}/rate_history.parquet")
        exact = {r[0]: r[1] for r in history.groupBy("load_date").agg(F.count_distinct("entity")).collect()}
        for r in approx_distinct_areas(history).collect():
            truth = exact[r.load_date]
            if truth < 100:
                assert r.areas_estimate == truth
            elif truth >= 1000:
                assert abs(r.areas_estimate - truth) <= 0.05 * truth


def test_distinct_areas_of_a_small_and_a_very_large_release(spark):
    # Made-up releases: 60 areas, each twice, and 200,000 areas.
    small = spark.range(120).selectExpr("date'2025-01-01' AS load_date", "concat('a', id % 60) AS entity")
    large = spark.range(200_000).selectExpr("date'2025-02-01' AS load_date", "concat('a', id) AS entity")
    found = {r.load_date.month: r.areas_estimate for r in approx_distinct_areas(small.union(large)).collect()}
    assert found[1] == 60
    assert abs(found[2] - 200_000) <= 10_000


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_quantiles_are_data_values_within_rank_error(spark, scale):
    newest = latest_version(spark.read.parquet(f"{data_dir(scale)}/rate_history.parquet")).cache()
    got = {r.year: r for r in approx_rate_quantiles(newest).collect()}
    # The test gathers each year's rates to check ranks by brute force.
    for year, values in newest.groupBy("year").agg(F.sort_array(F.collect_list("unemployment_rate")).alias("v")).collect():
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            picked = getattr(got[year], name)
            assert picked in values
            rank = sum(1 for v in values if v <= picked) / len(values)
            assert abs(rank - q) <= 0.01
