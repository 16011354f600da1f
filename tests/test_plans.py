"""Physical plans: pushdown reaches the scan, no Python runs per row."""

from conftest import data_dir

from vintagepanel import queries


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_any_query_plan(spark):
    folder = data_dir("sf0.001")
    for name in ("build_mart", "latest_rates_history", "revision_summary", "release_gate", "kpis_by_year", "stale_mart_rows"):
        plan = _plan(getattr(queries, name)(spark, folder))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_release_filter_and_latest_year_reach_the_scan(spark):
    folder = data_dir("sf0.001")
    plan = _plan(queries.rows_for_release(spark, folder))
    assert "PushedFilters: [IsNotNull(load_date), EqualTo(load_date," in plan
    from vintagepanel.plans.views import top_latest

    mart = spark.read.parquet(f"{folder}/rate_mart.parquet")
    plan = _plan(top_latest(mart))
    assert "EqualTo(year,ScalarSubquery" in plan
    assert "TakeOrderedAndProject" in plan


def test_history_shuffled_once_by_entity_for_versions_and_lag(spark):
    from vintagepanel.plans.mart import newest_with_previous

    history = spark.read.parquet(f"{data_dir('sf0.001')}/rate_history.parquet")
    plan = _plan(newest_with_previous(history))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "hashpartitioning(entity" in plan


def test_scan_reads_only_needed_columns(spark):
    history = spark.read.parquet(f"{data_dir('sf0.001')}/rate_history.parquet")
    from vintagepanel.operators.profiles import approx_distinct_areas

    plan = _plan(approx_distinct_areas(history))
    assert "ReadSchema: struct<load_date:date,entity:string>" in plan


def test_versions_are_dealt_out_before_they_are_combined(spark):
    # The scan's tasks hold no table of area-years in memory.
    for name in ("release_diff", "release_latency"):
        plan = _plan(getattr(queries, name)(spark, data_dir("sf0.001")))
        scan_side = plan[plan.rindex("Exchange hashpartitioning(entity"):]
        assert "Aggregate" not in scan_side, name
