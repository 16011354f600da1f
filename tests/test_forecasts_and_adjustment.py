"""Forecast ranges on known years, adjusted rates against a direct solution, suspect rates by hand."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.readwriter import DataFrameWriter
from conftest import data_dir

from vintagepanel.operators.adjustment import reconcile_aggregates
from vintagepanel.operators.components import change_components
from vintagepanel.operators.forecasts import forecast_rates
from vintagepanel.operators.suspects import suspect_rates
from vintagepanel.operators.versions import latest_version

PANEL = "entity string, year int, unemployment_rate decimal(10,6)"
MEMBERS = "aggregate_entity string, member_entity string, from_year int, to_year int"


@pytest.fixture(scope="module")
def latest(spark):
    return latest_version(spark.read.parquet(f"{data_dir('sf0.01')}/rate_history.parquet")).persist()


def test_ranges_hold_the_stated_share_of_later_rates(latest):
    rates = {(r.entity, r.year): float(r.unemployment_rate) for r in latest.collect()}
    found = forecast_rates(latest).collect()
    final = max(year for _, year in rates)
    areas = {e for e, _ in rates}
    assert len(found) == len({(r.entity, r.base_year, r.year) for r in found}) == 6 * len(areas)
    assert all(0 <= r.low <= r.forecast <= r.high <= 100 for r in found)
    last = {e: rates[e, max(y for a, y in rates if a == e and y <= final - 3)] for e in areas}
    middle = np.median(list(last.values()))
    trial = [r for r in found if r.base_year == final - 3 and (r.entity, r.year) in rates]
    for high in (False, True):
        for year in range(final - 2, final + 1):
            inside = [r.low <= rates[r.entity, r.year] <= r.high for r in trial if r.year == year and (last[r.entity] > middle) == high]
            assert 0.7 <= np.mean(inside) <= 0.9
    error = lambda guess: np.mean([abs(guess(r) - rates[r.entity, r.year]) for r in trial])
    assert error(lambda r: r.forecast) <= 1.02 * error(lambda r: last[r.entity])


def test_trial_does_not_look_ahead(latest):
    final = latest.agg({"year": "max"}).first()[0]
    trial = {tuple(r) for r in forecast_rates(latest).where(f"base_year = {final - 3}").collect()}
    assert trial == {tuple(r) for r in forecast_rates(latest.where(f"year <= {final - 3}")).where(f"base_year = {final - 3}").collect()}


def test_forecasts_of_short_panels(spark):
    one = spark.createDataFrame([("A", 2020, Decimal(-1)), ("B", 2020, Decimal(4))], PANEL)
    assert sorted(tuple(r)[::2] for r in forecast_rates(one).where("year = 2021").collect()) == [("A", 2021, 0.0), ("B", 2021, 4.0)]
    assert forecast_rates(one.limit(0)).count() == 0


def direct_solution(rates, members):
    """All years' bonds as one dense system."""
    keys = sorted(rates)
    at = {k: i for i, k in enumerate(keys)}
    bonds = []
    for g, year in keys:
        inside = {m for a, m, since, until in members if a == g and since <= year and (until is None or year <= until) and (m, year) in at}
        if inside:
            row = np.zeros(len(keys))
            row[at[g, year]] = 1
            for m in inside:
                row[at[m, year]] -= 1 / len(inside)
            bonds.append(row)
    bonds, given = np.array(bonds), np.array([float(rates[k]) for k in keys])
    return dict(zip(keys, given - np.linalg.pinv(bonds) @ (bonds @ given))), bonds, keys


def test_adjusted_rates_equal_the_direct_solution(spark):
    pick = random.Random(3)
    areas = [f"area {k}" for k in range(30)]
    # Aggregates that overlap, hold one another, themselves alone, or nothing known.
    members = [(f"area {g}", pick.choice(areas), pick.choice((1999, 2001)), pick.choice((None, 2001))) for g in range(8) for _ in range(9)]
    members += members[:5] + [("area 9", "area 9", 1990, None), ("area 10", "gone", 1990, None), ("unknown", "area 1", 1990, None)]
    members += [("area 11", m, 1990, None) for m in areas]
    rates = {(e, year): Decimal(pick.randrange(100_000_000)) / 1_000_000 for e in areas for year in (2000, 2001, 2002) if pick.random() < 0.9}
    found = reconcile_aggregates(spark.createDataFrame([(*k, v) for k, v in rates.items()], PANEL), spark.createDataFrame(members, MEMBERS)).collect()
    want, bonds, keys = direct_solution(rates, members)
    assert len(found) == len(rates)
    assert all(r.unemployment_rate == rates[r.entity, r.year] for r in found)
    got = {(r.entity, r.year): r.adjusted_rate for r in found}
    assert np.abs(bonds @ np.array([got[k] for k in keys])).max() < 1e-7
    assert np.allclose([got[k] for k in keys], [want[k] for k in keys], atol=1e-6)


def test_rates_without_aggregates_stay(spark):
    panel = spark.createDataFrame([("A", 2020, Decimal(3))], PANEL)
    nobody = spark.createDataFrame([], MEMBERS)
    assert [r.adjusted_rate for r in reconcile_aggregates(panel, nobody).collect()] == [3.0]
    assert reconcile_aggregates(panel.limit(0), nobody).count() == 0


def test_parts_of_a_change(spark):
    rows = [("A", 2000, 1), ("A", 2001, 4), ("B", 2000, 2), ("B", 2001, 3), ("C", 2000, 9), ("C", 2001, 7), ("C", 2003, 1)]
    panel = spark.createDataFrame([(e, y, Decimal(v)) for e, y, v in rows], PANEL)
    members = spark.createDataFrame([("R", "A", 1990, None), ("R", "A", 2001, 2005), ("R", "B", 2001, 2001), ("R", "C", 1990, 2000)], MEMBERS)
    found = {r.member_entity: tuple(r)[2:] for r in change_components(panel, members).collect()}
    # Changes are 3, 1 and -2; C had left the region, and its gap in 2002 leaves 2003 without a change.
    assert found == {"A": (2001, Decimal(3), pytest.approx(2 / 3), pytest.approx(4 / 3), 1.0), "B": (2001, Decimal(1), pytest.approx(2 / 3), pytest.approx(4 / 3), -1.0)}


def test_suspects_by_hand(spark):
    day = lambda k: dt.date(2020, k, 1)
    rows = [
        (day(1), "A", 2000, 5), (day(2), "A", 2000, 130), (day(3), "A", 2000, None),  # shown, as the last one is empty
        (day(1), "A", 2001, 6), (day(2), "A", 2001, 20), (day(3), "A", 2001, 7),  # median of 5, 6, 7, 20 is 6.5
        (day(1), "B", 2000, -1),
        (day(1), "C", 2000, 2), (day(1), "C", 2001, 6), (day(1), "C", 2003, 90),  # thrice 4 is still in line
    ]
    history = spark.createDataFrame([(d, e, y, None if v is None else Decimal(v)) for d, e, y, v in rows], "load_date date, " + PANEL)
    assert sorted(tuple(r) for r in suspect_rates(history).collect()) == [
        (day(1), "B", 2000, Decimal(-1), "impossible", None, True, None),
        (day(2), "A", 2000, Decimal(130), "impossible", 6.5, True, Decimal(5)),
        (day(2), "A", 2001, Decimal(20), "out_of_line", 6.5, False, Decimal(7)),
    ]


def test_solver_steps_broadcast_nothing(spark, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def watched(self, path, *args, **kwargs):
        if "/product-" in path or "/state-" in path:
            plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    latest = spark.createDataFrame([(e, 2020, Decimal(r)) for e, r in (("all", 9), ("a", 2), ("b", 4))], PANEL)
    members = spark.createDataFrame([("all", "a", 2000, None), ("all", "b", 2000, None)], MEMBERS)
    rates = {r.entity: r.adjusted_rate for r in reconcile_aggregates(latest, members).collect()}
    assert rates["all"] == pytest.approx((rates["a"] + rates["b"]) / 2)
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans[1:])
