"""One release against what was known before it, worked out by hand."""

import datetime as dt
from decimal import Decimal

from vintagepanel.operators.revisions import release_diff, revision_summary

HISTORY = "load_date date, entity string, year int, unemployment_rate decimal(10,6)"


def test_every_status(spark):
    day = lambda month: dt.date(2020, month, 1)
    rows = [
        (1, "same", 5), (2, "same", None), (3, "same", 5),  # the empty delivery in between doesn't count
        (1, "revised", 4), (2, "revised", 6), (3, "revised", 5),
        (2, "withdrawn", 7), (3, "withdrawn", None),
        (3, "new", 8), (4, "new", 9),
        (1, "empty", None), (3, "empty", None),
        (1, "not delivered", 1), (4, "later", 1),
    ]
    history = spark.createDataFrame([(day(m), e, 2019, None if v is None else Decimal(v)) for m, e, v in rows], HISTORY)
    found = {r.entity: tuple(r)[2:] for r in release_diff(history, "2020-03-01").collect()}
    assert found == {
        "same": (5, 5, "unchanged", 0),
        "revised": (6, 5, "revised", -1),
        "withdrawn": (7, None, "withdrawn", None),
        "new": (None, 8, "new", None),
        "empty": (None, None, "empty", None),
    }
    third = next(r for r in revision_summary(history).collect() if r.load_date == day(3))
    assert tuple(third)[1:] == (5, 1, 1, 1, 1, 1, 1)
