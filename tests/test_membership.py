"""Aggregate areas against figures worked out by hand."""

from decimal import Decimal as D

from vintagepanel.operators.membership import aggregate_consistency


def test_aggregates_against_their_members(spark):
    # Made-up areas: B leaves after 2020, A is listed twice, X never reports.
    rates = [("All", 2020, "5.0"), ("All", 2021, "5.0"), ("Lone", 2020, "1.0"), ("A", 2020, "4.0"), ("B", 2020, "4.01"), ("A", 2021, "6.0")]
    newest = spark.createDataFrame([(e, y, D(r)) for e, y, r in rates], "entity string, year int, unemployment_rate decimal(10,6)")
    members = spark.createDataFrame(
        [("All", "A", 2000, None), ("All", "A", 2010, None), ("All", "B", 2000, 2020), ("All", "X", 2000, None), ("Lone", "X", 2000, None)],
        "aggregate_entity string, member_entity string, from_year int, to_year int",
    )
    out = {tuple(r[:2]): tuple(r[3:]) for r in aggregate_consistency(newest, members).collect()}
    assert out == {
        ("All", 2020): (3, 2, D("4.01"), D("1.00"), False),
        ("All", 2021): (2, 1, D("6.00"), D("-1.00"), False),
        ("Lone", 2020): (1, 0, None, None, None),
    }
