from conftest import assert_same_rows

from vintagepanel.plans.mart import build_mart
from vintagepanel.sqlfiles import reference_sql


def test_build_mart_matches_reference(spark, sf):
    history = spark.read.parquet(f"{sf}/rate_history.parquet")
    assert_same_rows(build_mart(history), reference_sql("build_mart"), sf)
