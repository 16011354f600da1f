"""Validity periods, crises and regions against figures worked out by hand. All areas are made up."""

import datetime as dt
from decimal import Decimal as D

from vintagepanel import queries
from vintagepanel.operators.membership import regional_differences
from vintagepanel.operators.series import crisis_recovery
from vintagepanel.operators.versions import condense_history, latest_version

PANEL = "entity string, year int, unemployment_rate decimal(10,6)"


def test_periods_merge_repeats_and_skip_withdrawals(spark):
    day = lambda month: dt.date(2024, month, 1)
    rates = [(1, "5", "X"), (2, "5", "X"), (3, None, "X"), (4, "5", "X"), (5, "6", "X"), (6, "5", "X"), (7, "5", None)]
    rows = [(day(m), "A", c, 2020, r and D(r)) for m, r, c in rates]
    history = spark.createDataFrame(rows, "load_date date, entity string, code string, year int, unemployment_rate decimal(10,6)")
    out = sorted(condense_history(history).collect(), key=lambda r: r.valid_from)
    assert [(r.code, int(r.unemployment_rate), r.valid_from.month, r.valid_to and r.valid_to.month, r.deliveries) for r in out] == [
        ("X", 5, 1, 5, 3),
        ("X", 6, 5, 6, 1),
        ("X", 5, 6, 7, 1),
        (None, 5, 7, None, 1),
    ]


def test_periods_hold_every_past_panel(spark, tiny):
    history = queries.history(spark, tiny)
    periods = condense_history(history).cache()
    assert periods.groupBy().sum("deliveries").first()[0] == history.where("unemployment_rate IS NOT NULL").count()
    for day in ("2020-01-01", "2022-06-15", "2024-12-01"):
        known = periods.where(f"valid_from <= '{day}' AND (valid_to IS NULL OR valid_to > '{day}')")
        known = known.select("entity", "code", "year", "unemployment_rate")
        panel = latest_version(history, day).select(*known.columns)
        assert known.exceptAll(panel).isEmpty() and panel.exceptAll(known).isEmpty()


def test_crisis_peak_and_recovery(spark):
    rates = [
        ("Back", 2007, 5), ("Back", 2008, 7), ("Back", 2009, 8), ("Back", 2010, 8), ("Back", 2012, 5), ("Back", 2013, 4),
        ("Never", 2019, 5), ("Never", 2020, 9), ("Never", 2022, 6),
        ("Calm", 2007, 5), ("Calm", 2009, 4), ("Calm", 2010, 3),
        ("Silent", 2019, 5), ("Late", 2008, 5),
    ]
    out = crisis_recovery(spark.createDataFrame([(e, y, D(r)) for e, y, r in rates], PANEL)).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in out} == {
        ("Back", 2008): (5, 8, 2009, 3, 2012),
        ("Never", 2020): (5, 9, 2020, 4, None),
        ("Calm", 2008): (5, 4, 2009, -1, None),
        ("Silent", 2020): (5, None, None, None, None),
    }


def test_regions_by_level_and_volatility(spark):
    rates = [("A", 2018, 2), ("A", 2020, 6), ("A", 2021, 4), ("A", 2022, 90), ("B", 2020, 8)]
    members = [("All", "A", 2000, 2020), ("All", "A", 2019, 2021), ("All", "B", 2000, None), ("All", "Gone", 2000, None), ("Empty", "Gone", 2000, None)]
    out = regional_differences(
        spark.createDataFrame([(e, y, D(r)) for e, y, r in rates], PANEL),
        spark.createDataFrame(members, "aggregate_entity string, member_entity string, from_year int, to_year int"),
    )
    assert {r[0]: tuple(r[1:]) for r in out.collect()} == {"All": (2, 6.0, 4.0, 8.0, 3.0, 3.0), "Empty": (0, None, None, None, None, None)}
