"""Faulty releases are loaded with their sound rows; the others are kept aside."""

import datetime as dt
from decimal import Decimal as D

from vintagepanel import schemas as S
from vintagepanel.plans import jobs
from vintagepanel.plans.salvage import quarantine, salvage_releases
from vintagepanel.sources import tables

OLD, RUN = dt.datetime(2024, 1, 1), dt.datetime(2025, 7, 4)
JAN, FEB, MAR = "2025-01-01", "2025-02-01", "2025-03-01"


def test_sound_rows_are_loaded_and_the_rest_quarantined(spark, tmp_path):
    wh = jobs.Warehouse(str(tmp_path))
    day = dt.date.fromisoformat
    # Made-up releases. January is delivered again; February holds faults only.
    known = [(day("2024-12-01"), "A", None, 2020, D(1), OLD), (day(JAN), "Gone", None, 2020, D(1), OLD), (day(FEB), "Gone", None, 2020, D(1), OLD)]
    jobs.seed_warehouse(wh, spark.createDataFrame(known, S.HISTORY_SCHEMA))
    landed = [
        (JAN, "A", "a", 2020, 1.0000004), (JAN, "A", "a", 2020, 1.0000001), (JAN, "a", "a", 2020, 2.0), (JAN, "A ", None, 2020, None),
        (JAN, "B", None, 2020, None), (JAN, "B", None, 2020, None), (JAN, "B", None, None, 5.0),
        (JAN, "C", None, 2020, 1.0), (JAN, "C", None, 2020, 1.0), (JAN, "C", "c", 2020, 1.0),
        (JAN, "D", "x" * 11, 2020, 1.0), (JAN, "D", "d", 2020, 3.0),
        (FEB, None, "x" * 11, 2020, 1.0), (FEB, "E" * 256, None, 2020, 1e5), (FEB, "F", None, 2020, 1.0), (FEB, "F", None, 2020, 2.0),
        (MAR, "A", None, None, 1.0),
    ]
    raw = spark.createDataFrame(landed, S.RAW_SCHEMA)
    want = {
        ("2024-12-01", "A", None, D(1), OLD), (JAN, "A", "a", D(1), RUN), (JAN, "a", "a", D(2), RUN),
        (JAN, "A ", None, None, RUN), (JAN, "B", None, None, RUN), (JAN, "D", "d", D(3), RUN),
    }
    for _ in range(2):
        report = salvage_releases(spark, wh, raw, RUN)
        rows = tables.read_history(spark, wh.history).collect()
        assert len(rows) == len(want)
        assert {(str(r.load_date), r.entity, r.code, r.unemployment_rate, r.created_at) for r in rows} == want
        assert {tuple(r) for r in report.collect()} == {(JAN, 12, 5, 2, 1, 4), (FEB, 4, 0, 0, 0, 4), (MAR, 1, 0, 0, 1, 0)}
        aside = sorted(((r.load_date, r.entity or "", r.unemployment_total_pct, r.reasons) for r in quarantine(spark, wh).collect()), key=str)
        assert aside == sorted(
            [(JAN, "C", 1.0, ["repeated_key"])] * 3
            + [(JAN, "D", 1.0, ["long_code"]), (FEB, "", 1.0, ["null_entity", "long_code"]), (FEB, "E" * 256, 1e5, ["long_entity", "rate_overflow"])]
            + [(FEB, "F", 1.0, ["repeated_key"]), (FEB, "F", 2.0, ["repeated_key"])],
            key=str,
        )
    # A corrected delivery empties the release's quarantine and leaves the others'.
    salvage_releases(spark, wh, spark.createDataFrame([(FEB, "F", None, 2020, 1.0)], S.RAW_SCHEMA), dt.datetime(2025, 7, 5))
    assert {r.load_date for r in quarantine(spark, wh).select("load_date").collect()} == {JAN}


def test_nothing_landed_changes_nothing(spark, tmp_path):
    wh = jobs.Warehouse(str(tmp_path))
    jobs.seed_warehouse(wh, spark.createDataFrame([(dt.date(2025, 1, 1), "A", None, 2020, D(1), OLD)], S.HISTORY_SCHEMA))
    assert quarantine(spark, wh).count() == 0
    assert salvage_releases(spark, wh, spark.createDataFrame([], S.RAW_SCHEMA)).count() == 0
    assert tables.read_history(spark, wh.history).count() == 1
