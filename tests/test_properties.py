"""Properties: order and partitioning do not matter; figures match brute force."""

from decimal import ROUND_HALF_UP, Decimal

from conftest import data_dir
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vintagepanel.operators.versions import current_mart
from vintagepanel.operators.yearstats import with_year_statistics
from vintagepanel.plans.mart import build_mart
from vintagepanel.plans.views import category_stats

PANEL = "entity string, year int, unemployment_rate decimal(10,6)"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_mart_ignores_row_order_and_partitioning(spark):
    history = spark.read.parquet(f"{data_dir('sf0.001')}/rate_history.parquet")
    shuffled = history.orderBy(F.rand(3)).repartition(13)
    assert _rows(build_mart(history)) == _rows(build_mart(shuffled))


def test_category_counts_add_up_to_current_rows(spark):
    mart = spark.read.parquet(f"{data_dir('odd')}/rate_mart.parquet")
    total = category_stats(mart).agg(F.sum("country_count")).first()[0]
    assert total == current_mart(mart).count()


def _half_away(value: Decimal, places: str) -> Decimal:
    return value.quantize(Decimal(places), rounding=ROUND_HALF_UP)


def _brute_force(rows):
    out = {}
    years = {y for _, y, _ in rows}
    for year in years:
        rates = [r for _, y, r in rows if y == year]
        n = len(rates)
        mean = sum(rates) / Decimal(n)
        for e, y, r in rows:
            if y != year:
                continue
            higher = sum(1 for x in rates if x > r)
            lower = sum(1 for x in rates if x < r)
            pct = Decimal(0) if n == 1 else _half_away(Decimal(lower * 1000) / Decimal(n - 1) / 1000, "0.001")
            out[(e, y)] = (
                _half_away(mean, "0.01"),
                _half_away(r - mean, "0.01"),
                higher + 1,
                pct,
            )
    return out


rates = st.decimals(min_value=Decimal("-1"), max_value=Decimal("40"), places=3).map(lambda d: d.quantize(Decimal("0.000001")))
panels = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d", "e", "f"]), st.sampled_from([2019, 2020, 2021]), rates),
    min_size=1,
    max_size=18,
    unique_by=lambda t: (t[0], t[1]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(panel=panels)
def test_year_statistics_match_brute_force(spark, panel):
    # Made-up panels with ties, negative rates and single-row years.
    df = spark.createDataFrame(panel, PANEL)
    got = {
        (r.entity, r.year): (r.global_avg_year, r.diff_from_global_avg, r.rank_by_year, r.percentile_by_year)
        for r in with_year_statistics(df).collect()
    }
    assert got == _brute_force(panel)
