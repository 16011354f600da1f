"""Mart upsert: matched keys update, new keys get fresh ids, the rest stays."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from vintagepanel import schemas as S
from vintagepanel.plans.upsert import assign_record_ids, mart_upsert, stamp_audit, with_dense_ids

OLD = dt.datetime(2024, 1, 1, 0, 0, 0)
NOW = dt.datetime(2025, 7, 4, 2, 15, 0)


def _stored(spark):
    # Made-up stored mart rows (ids with gaps, one superseded version).
    base = dict(unemployment_category="Low", prev_year_rate=None, year_over_year_change=None,
                trend_direction="No previous data", global_avg_year=D("5.00"), diff_from_global_avg=D("0.00"),
                rank_by_year=1, percentile_by_year=D("0.000"), dm_refresh_date=OLD.date(), created_at=OLD,
                updated_at=OLD)
    rows = [
        dict(base, record_id=10, entity="A", code="OLD", year=2020, unemployment_rate=D("5.000000"),
             source_load_date=dt.date(2025, 1, 1), prev_year_rate=D("9.99")),
        dict(base, record_id=42, entity="B", code="BBB", year=2020, unemployment_rate=D("6.000000"),
             source_load_date=dt.date(2025, 1, 1)),
    ]
    return spark.createDataFrame([tuple(r[c] for c in S.MART_COLUMNS) for r in rows], S.MART_SCHEMA)


def _computed(spark):
    cols = S.MART_BUSINESS_COLUMNS
    rows = [
        ("A", "NEW", 2020, D("5.500000"), dt.date(2025, 1, 1), "Low", None, None, "No previous data",
         D("5.50"), D("0.00"), 1, D("0.000")),
        ("C", "CCC", 2020, D("7.000000"), dt.date(2025, 2, 1), "Low", None, None, "No previous data",
         D("7.00"), D("0.00"), 1, D("0.000")),
        ("D", None, 2021, D("1.000000"), dt.date(2025, 2, 1), "Very Low", None, None, "No previous data",
         D("1.00"), D("0.00"), 1, D("0.000")),
    ]
    schema = ", ".join(f"{c} {S.MART_SCHEMA[c].dataType.simpleString()}" for c in cols)
    return spark.createDataFrame(rows, schema)


def test_upsert_semantics(spark):
    merged = mart_upsert(_stored(spark), _computed(spark), NOW)
    rows = {(r.entity, r.year): r for r in merged.collect()}
    assert len(rows) == 4
    a = rows[("A", 2020)]
    # Matched: figures replaced (prev set to NULL), code, id and creation kept.
    assert (a.record_id, a.code, a.created_at) == (10, "OLD", OLD)
    assert a.unemployment_rate == D("5.500000") and a.prev_year_rate is None
    assert (a.dm_refresh_date, a.updated_at) == (NOW.date(), NOW)
    b = rows[("B", 2020)]
    assert (b.record_id, b.updated_at, b.dm_refresh_date) == (42, OLD, OLD.date())
    new_ids = sorted(rows[k].record_id for k in (("C", 2020), ("D", 2021)))
    assert new_ids[0] > 42 and len(set(new_ids)) == 2
    assert rows[("C", 2020)].created_at == NOW and rows[("C", 2020)].code == "CCC"


def test_dense_ids_are_unique_consecutive_and_stable(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("k", F.col("id") % 13)
    numbered = with_dense_ids(df, 101)
    first = sorted(r.record_id for r in numbered.collect())
    assert first == list(range(101, 1101))
    again = {r.id: r.record_id for r in numbered.collect()}
    assert again == {r.id: r.record_id for r in numbered.collect()}


def test_assign_ids_only_for_new_keys(spark):
    ids = assign_record_ids(_computed(spark), _stored(spark)).collect()
    assert sorted((r.entity, r.year) for r in ids) == [("C", 2020), ("D", 2021)]
    assert all(r.record_id > 42 for r in ids)


def test_stamp_audit(spark):
    stored = _stored(spark)
    out = {r.record_id: r for r in stamp_audit(stored, NOW, F.col("entity") == "A").collect()}
    assert out[10].created_at == OLD and out[42].created_at == NOW
    assert {r.updated_at for r in out.values()} == {NOW}
    assert {r.dm_refresh_date for r in out.values()} == {NOW.date()}
