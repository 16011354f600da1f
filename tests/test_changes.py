"""A mart carried along by changes equals a full rebuild after every release."""

import datetime as dt

from conftest import data_dir

from vintagepanel.plans import jobs
from vintagepanel.plans.changes import MartFeed, apply_changes
from vintagepanel.plans.mart import build_mart
from vintagepanel.sources import tables


def test_each_release_equals_a_full_rebuild(spark, tmp_path):
    small = data_dir("sf0.001")
    wh = jobs.Warehouse(str(tmp_path))
    jobs.seed_warehouse(wh, spark.read.parquet(f"{small}/rate_history.parquet"))
    raw = spark.read.parquet(f"{small}/raw_extract.parquet")
    feed = MartFeed(spark, wh)
    first = feed.start()
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert feed.changes().count() == 0
    for day in ("2024-12-01", "2025-02-01", "2025-03-01", "2025-04-01"):
        before = rows(feed.mart())
        valid = feed.carry(raw, day).valid
        after = rows(feed.mart())
        assert valid == (day != "2025-03-01")
        assert after == (rows(build_mart(tables.read_history(spark, wh.history))) if valid else before)
    changes = feed.changes()
    assert {str(r.load_date) for r in changes.select("load_date").distinct().collect()} == {"2024-12-01", "2025-02-01", "2025-04-01"}
    assert rows(apply_changes(first, changes)) == after
    # The same release again changes nothing; withdrawing its rows removes what only it had.
    known = changes.count()
    feed.carry(raw, "2025-04-01")
    assert feed.changes().count() == known
    feed.carry(raw.limit(0), "2025-04-01", dt.datetime(2025, 9, 1))
    assert rows(feed.mart()) == rows(build_mart(tables.read_history(spark, wh.history)))
    assert feed.changes().where("change = 'removed' AND changed_columns IS NULL AND code IS NULL").count() > 0
