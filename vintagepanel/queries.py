"""Ready-made jobs over a folder of tables: ``fn(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``rate_history.parquet`` (the history of loaded
releases), ``raw_extract.parquet`` (landed releases not yet loaded) and
``rate_mart.parquet`` (the stored mart). Jobs that write create a fresh
warehouse under the session's checkpoint folder, seed it from those tables
and return the written table read back, so every run starts from the same
state and nothing outside its own folder changes.

Parameters that a scheduler would pass (a release date, a cut-off, a run
time) are fixed below so that every entry point is reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagepanel import schemas as S
from vintagepanel.operators import (
    adjustment,
    breaks,
    checks,
    components,
    conform,
    forecasts,
    membership,
    profiles,
    renames,
    revisions,
    series,
    shapes,
    suspects,
    versions,
    vintages,
)
from vintagepanel.plans import changes, jobs, mart, names, reconcile, salvage, upsert, views
from vintagepanel.session import run_folder, table_path
from vintagepanel.sources import snapshots, tables

# Release dates and cut-offs the entry points use.
FIRST_RELEASE = "2020-01-01"
REDELIVERED_RELEASE = "2024-12-01"
AS_OF_HISTORY = "2022-06-01"
AS_OF_MART = "2024-06-01"
CLEAN_NEW_RELEASE = "2025-02-01"
CASTABLE_RELEASE = "2025-01-01"
LATEST_YEAR_RELEASE = "2025-03-01"
ROUNDTRIP_RELEASE = "2025-05-01"
TRAILING_BACK = 5
SELECTED_CODES = 10
AUDIT_NOW = dt.datetime(2025, 7, 4, 2, 15, 0)
#: Releases whose stored mart rows count as updated by an audit stamp.
AUDIT_UPDATED_RELEASE = dt.date(2024, 9, 1)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "rate_history")).select(*S.HISTORY_COLUMNS)


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "raw_extract"))


def stored_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "rate_mart")).select(*S.MART_COLUMNS)


def seeded_warehouse(
    spark: SparkSession, data_dir: str, job: str, with_mart: bool = False, with_history: bool = True
) -> jobs.Warehouse:
    """A fresh warehouse for one run of ``job``, seeded with the given history
    (unless ``with_history`` is false) and stored mart (when ``with_mart``)."""
    wh = jobs.Warehouse(run_folder(spark, job))
    if with_history:
        jobs.seed_warehouse(wh, history(spark, data_dir), stored_mart(spark, data_dir) if with_mart else None)
    elif with_mart:
        tables.write_version(stored_mart(spark, data_dir), wh.mart)
    return wh


# ------------------------------------------------------ mart and columns


def build_mart(spark, data_dir):
    """Flagship: the mart's business columns from the whole history."""
    return mart.build_mart(history(spark, data_dir))


def mart_as_of(spark, data_dir):
    """The mart as a run at release ``AS_OF_MART`` computed it."""
    return mart.build_mart(history(spark, data_dir), as_of=AS_OF_MART)


def latest_version(spark, data_dir):
    """Newest non-null version per area and year; a withdrawn value falls back to an older one."""
    return versions.latest_version(history(spark, data_dir))


def history_as_of(spark, data_dir):
    """The panel as known at release ``AS_OF_HISTORY``: newest non-null versions up to it."""
    return versions.latest_version(history(spark, data_dir), as_of=AS_OF_HISTORY)


def drop_missing_rate(spark, data_dir):
    """History rows that carry a rate, all columns unchanged."""
    return versions.drop_missing_rate(history(spark, data_dir))


def previous_rate(spark, data_dir):
    """Newest versions with the area's previous observed rate (gaps not filled)."""
    return mart.previous_rate(history(spark, data_dir))


def year_mean(spark, data_dir):
    """Newest versions with the exact mean rate of their year, 2 decimals."""
    return mart.year_mean(history(spark, data_dir))


def year_rank(spark, data_dir):
    """Newest versions ranked within their year, highest rate first, ties sharing."""
    return mart.year_rank(history(spark, data_dir))


def year_percentile(spark, data_dir):
    """Newest versions with their percent rank within the year, 3 decimals."""
    return mart.year_percentile(history(spark, data_dir))


def rate_band(spark, data_dir):
    """Newest versions with their rate band (a cut value belongs to the higher band)."""
    return mart.rate_band(history(spark, data_dir))


def trend_label(spark, data_dir):
    """Newest versions labelled improving, worsening or stable against the previous year."""
    return mart.trend_label(history(spark, data_dir))


def rate_change(spark, data_dir):
    """Newest versions with the change from the previous observed year, 2 decimals."""
    return mart.rate_change(history(spark, data_dir))


def mean_deviation(spark, data_dir):
    """Newest versions with their distance from the exact yearly mean, 2 decimals."""
    return mart.mean_deviation(history(spark, data_dir))


# ------------------------------------------------------------- views


def current_mart(spark, data_dir):
    """Newest stored mart version per area and year, all columns as stored."""
    return versions.current_mart(stored_mart(spark, data_dir))


def _stored_view(spark: SparkSession, df: DataFrame, job: str, *order) -> DataFrame:
    """Store a view as a table, read it back in the view's order."""
    folder = tables.write_version(df, run_folder(spark, job))
    return spark.read.parquet(folder).orderBy(*order)


def top_latest(spark, data_dir):
    """Top view, stored as a table and read back."""
    order = (F.col(S.RATE).desc_nulls_first(), F.col("entity"))
    return _stored_view(spark, views.top_latest(stored_mart(spark, data_dir)), S.TOP_VIEW, *order)


def recent_average(spark, data_dir):
    """Exact mean rate per area over the last five years (six calendar years)."""
    return views.recent_average(stored_mart(spark, data_dir))


def top_entities(spark, data_dir):
    """The 15 areas with the highest recent mean, with their position."""
    return views.top_entities(stored_mart(spark, data_dir))


def top_trends(spark, data_dir):
    """Trends view, stored as a table and read back."""
    return _stored_view(spark, views.top_trends(stored_mart(spark, data_dir)), S.TRENDS_VIEW, "entity", "year")


def category_stats(spark, data_dir):
    """Category view, stored as a table and read back."""
    order = (F.col("year").desc(), F.col("avg_rate").desc(), F.col("unemployment_category"))
    return _stored_view(spark, views.category_stats(stored_mart(spark, data_dir)), S.CATEGORY_VIEW, *order)


def kpis(spark, data_dir):
    """Headline of the latest year: mean rate, areas, worst area and its rate."""
    return views.kpis(stored_mart(spark, data_dir))


def kpis_by_year(spark, data_dir):
    """The headline figures for every year."""
    return views.kpis_by_year(stored_mart(spark, data_dir))


def entity_series(spark, data_dir):
    """Rate and band per area and year over the last 34 years."""
    return views.entity_series(stored_mart(spark, data_dir))


def global_trend(spark, data_dir):
    """Mean rate of all areas per year and the number of rated areas."""
    return views.global_trend(stored_mart(spark, data_dir))


def view_key_check(spark, data_dir):
    """Keys the literal top view over every stored version would repeat."""
    return views.view_key_check(stored_mart(spark, data_dir))


def refresh_views(spark, data_dir):
    """Publish the three views of the stored mart; one row per view."""
    wh = seeded_warehouse(spark, data_dir, "refresh_views", with_mart=True, with_history=False)
    return jobs.refresh_views(spark, wh).select("view", "rows")


# ------------------------------------------------------ history filters


def latest_year_rows(spark, data_dir):
    """History rows of the table-wide latest year."""
    return views.latest_year_of(history(spark, data_dir))


def trailing_years(spark, data_dir):
    """History rows of the last ``TRAILING_BACK`` years counted back from the latest."""
    return views.trailing_years_of(history(spark, data_dir), TRAILING_BACK)


def keep_entities(spark, data_dir):
    """History rows of the entities of the top-entities ranking."""
    chosen = views.top_entities(stored_mart(spark, data_dir)).select("entity")
    # ``chosen`` holds at most 15 rows.
    return history(spark, data_dir).join(F.broadcast(chosen.distinct()), "entity", "left_semi").select(
        *S.HISTORY_COLUMNS
    )


def rows_for_release(spark, data_dir):
    """History rows of release ``FIRST_RELEASE``."""
    return history(spark, data_dir).where(F.col("load_date") == F.lit(dt.date.fromisoformat(FIRST_RELEASE)))


# ---------------------------------------------------- history analysis


def history_profile(spark, data_dir):
    """Per loaded release: rows, areas, years, NULL rates and exact mean rate."""
    return profiles.history_profile(history(spark, data_dir))


def entity_stats(spark, data_dir):
    """Per area of release ``REDELIVERED_RELEASE``: rows, year range, exact mean."""
    return profiles.entity_stats(history(spark, data_dir), REDELIVERED_RELEASE)


def entity_stats_all_releases(spark, data_dir):
    """Per release and area: rows, year range, exact mean."""
    return profiles.entity_stats_all_releases(history(spark, data_dir))


def latest_rates_history(spark, data_dir):
    """Per release, its rows of its latest year with rounded rate and position."""
    return profiles.latest_rates_history(history(spark, data_dir))


def release_diff(spark, data_dir):
    """Release ``REDELIVERED_RELEASE`` against what was known before it."""
    return revisions.release_diff(history(spark, data_dir), REDELIVERED_RELEASE)


def revision_summary(spark, data_dir):
    """Per release after the first: new, revised, unchanged, withdrawn and empty values."""
    return revisions.revision_summary(history(spark, data_dir))


def revision_stats(spark, data_dir):
    """Per area-year: versions, NULL versions, distinct values, first and last values."""
    return revisions.revision_stats(history(spark, data_dir))


def coverage_gaps(spark, data_dir):
    """Years missing inside each area's series of newest values."""
    from vintagepanel.operators.series import coverage_gaps as gaps

    return gaps(versions.latest_version(history(spark, data_dir)))


def band_transitions(spark, data_dir):
    """Per year, areas moving between rate bands since their previous year."""
    from vintagepanel.operators.series import band_transitions as moves

    return moves(versions.latest_version(history(spark, data_dir)))


def release_latency(spark, data_dir):
    """Per release: area-years it delivered first and their lag in months."""
    return revisions.release_latency(history(spark, data_dir))


def revision_by_age(spark, data_dir):
    """Per age of a value (releases since its first delivery): how it gets revised."""
    return revisions.revision_by_age(history(spark, data_dir))


def late_observations(spark, data_dir):
    """Area-years first delivered after their area's first release."""
    return revisions.late_observations(history(spark, data_dir))


def aggregate_consistency(spark, data_dir):
    """Current rate of each aggregate area against those of its member areas, per year."""
    members = spark.read.parquet(table_path(data_dir, "area_members"))
    return membership.aggregate_consistency(versions.latest_version(history(spark, data_dir)), members)


def regional_differences(spark, data_dir):
    """Level and volatility of the member areas' rates, per aggregate area."""
    members = spark.read.parquet(table_path(data_dir, "area_members"))
    return membership.regional_differences(versions.latest_version(history(spark, data_dir)), members)


def change_components(spark, data_dir):
    """Yearly changes of member areas, split into global, regional and local parts."""
    members = spark.read.parquet(table_path(data_dir, "area_members"))
    return components.change_components(versions.latest_version(history(spark, data_dir)), members)


def reconcile_aggregates(spark, data_dir):
    """All current rates, adjusted so that each aggregate area's is the mean of its members'."""
    members = spark.read.parquet(table_path(data_dir, "area_members"))
    return adjustment.reconcile_aggregates(versions.latest_version(history(spark, data_dir)), members)


def forecast_rates(spark, data_dir):
    """Every area's rate in the next three years with a range, and the same three years earlier as a trial."""
    return forecasts.forecast_rates(versions.latest_version(history(spark, data_dir)))


def suspect_rates(spark, data_dir):
    """Delivered rates that can't be right, with the value expected and the one to show instead."""
    return suspects.suspect_rates(history(spark, data_dir))


def crisis_recovery(spark, data_dir):
    """Per area and crisis: rate before, peak, rise and year of recovery."""
    return series.crisis_recovery(versions.latest_version(history(spark, data_dir)))


def trend_groups(spark, data_dir):
    """Areas grouped by the shape of their series, and how far each lies from its group's mean."""
    return shapes.trend_groups(versions.latest_version(history(spark, data_dir)))


def trend_breaks(spark, data_dir):
    """Per area, the stretches of years in which its rate followed one line."""
    return breaks.trend_breaks(versions.latest_version(history(spark, data_dir)))


def headline_vintages(spark, data_dir):
    """Headline figures of every year as known at each release."""
    rows = history(spark, data_dir)
    releases = [r[0] for r in rows.select("load_date").distinct().orderBy("load_date").collect()]  # one a release
    return vintages.headline_vintages(condense_history(spark, data_dir), releases)


def resolve_names(spark, data_dir):
    """Landed areas unknown by name, traced to known ones by code and by spelling."""
    return renames.resolve_names(raw(spark, data_dir), history(spark, data_dir))


def condense_history(spark, data_dir):
    """The history as validity periods, written as a table and read back."""
    path = f"{run_folder(spark, 'condense-history')}/periods"
    versions.condense_history(history(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def approx_distinct_areas(spark, data_dir):
    """Estimated distinct areas per release (exact up to 16,384)."""
    return profiles.approx_distinct_areas(history(spark, data_dir))


def approx_rate_quantiles(spark, data_dir):
    """Approximate median and 90th percentile of the newest rates per year."""
    return profiles.approx_rate_quantiles(versions.latest_version(history(spark, data_dir)))


def stale_mart_rows(spark, data_dir):
    """Stored mart rows that no longer hold the newest version of their area-year."""
    return reconcile.stale_mart_rows(stored_mart(spark, data_dir), history(spark, data_dir))


def mart_drift(spark, data_dir):
    """Stored mart rows whose figures differ from a fresh computation."""
    return reconcile.mart_drift(stored_mart(spark, data_dir), mart.build_mart(history(spark, data_dir)))


# --------------------------------------------------------- raw extract


def release_gate(spark, data_dir):
    """Per landed release: rule counts, repeated keys and whether it may be loaded."""
    return checks.release_gate(raw(spark, data_dir))


def duplicate_keys(spark, data_dir):
    """Keys (release, area, year) occurring more than once among landed rows."""
    return checks.duplicate_keys(raw(spark, data_dir)).select("load_date", "entity", "year", "n")


def invalid_rows(spark, data_dir):
    """Landed rows breaking a history column rule, one row per rule broken."""
    return checks.invalid_rows(raw(spark, data_dir))


def conform_extract(spark, data_dir):
    """Landed rows with the five loading columns under the history names."""
    return conform.conform(raw(spark, data_dir))


def drop_missing_year(spark, data_dir):
    """Landed rows with a year, loading columns; everything else kept."""
    return conform.drop_missing_year(conform.conform(raw(spark, data_dir)))


def cast_to_history_schema(spark, data_dir):
    """Typed rows of release ``CASTABLE_RELEASE`` (its rates all fit)."""
    rows = raw(spark, data_dir).where(F.col("load_date") == F.lit(CASTABLE_RELEASE))
    return conform.cast_to_history(conform.drop_missing_year(conform.conform(rows)))


def extract_profile(spark, data_dir):
    """Per landed release: rows, distinct names, year range, mean rate."""
    return profiles.extract_profile(raw(spark, data_dir))


def latest_rates(spark, data_dir):
    """Rates of release ``LATEST_YEAR_RELEASE`` in its latest year, rounded, highest first."""
    return profiles.latest_rates(raw(spark, data_dir), LATEST_YEAR_RELEASE)


def load_counts(spark, data_dir):
    """Rows of release ``REDELIVERED_RELEASE`` landed and loaded."""
    return profiles.load_counts(raw(spark, data_dir), history(spark, data_dir), REDELIVERED_RELEASE)


def select_entities(spark, data_dir):
    """Rows of the ten smallest codes, passed as a ``~``-separated list."""
    extract = raw(spark, data_dir)
    codes = [r[0] for r in extract.where(F.col("code").isNotNull()).select("code").distinct().orderBy("code").limit(SELECTED_CODES).collect()]
    return conform.select_entities(extract, "~".join(codes))


def snapshot_roundtrip(spark, data_dir):
    """Write every release to its dated folder, read one back."""
    root = run_folder(spark, "snapshots")
    snapshots.write_snapshots(raw(spark, data_dir), root)
    return snapshots.read_snapshot(spark, root, ROUNDTRIP_RELEASE)


# ------------------------------------------------------ writes and jobs


def delete_release(spark, data_dir):
    """The history after removing release ``REDELIVERED_RELEASE``."""
    wh = seeded_warehouse(spark, data_dir, "delete_release")
    tables.delete_release(spark, wh.history, REDELIVERED_RELEASE)
    return tables.read_history(spark, wh.history)


def replace_release(spark, data_dir):
    """Reload release ``REDELIVERED_RELEASE`` from the landed rows."""
    wh = seeded_warehouse(spark, data_dir, "replace_release")
    jobs.load_release(spark, wh, raw(spark, data_dir), REDELIVERED_RELEASE)
    return tables.read_history(spark, wh.history)


def snapshot_to_history(spark, data_dir):
    """Validate and load release ``CLEAN_NEW_RELEASE`` into the history."""
    wh = seeded_warehouse(spark, data_dir, "snapshot_to_history")
    jobs.load_release(spark, wh, raw(spark, data_dir), CLEAN_NEW_RELEASE)
    return tables.read_history(spark, wh.history)


def append_rows(spark, data_dir):
    """Append the typed rows of ``CLEAN_NEW_RELEASE`` to the history."""
    wh = seeded_warehouse(spark, data_dir, "append_rows")
    rows = raw(spark, data_dir).where(F.col("load_date") == F.lit(CLEAN_NEW_RELEASE))
    typed = conform.cast_to_history(conform.drop_missing_year(conform.conform(rows)))
    tables.append_rows(conform.stamp_created(typed, jobs.utc_now()), wh.history)
    return tables.read_history(spark, wh.history)


def mart_upsert(spark, data_dir):
    """Merge a fresh mart computation into the stored mart."""
    computed = mart.build_mart(history(spark, data_dir))
    merged = upsert.mart_upsert(stored_mart(spark, data_dir), computed, jobs.utc_now())
    folder = tables.write_version(merged, run_folder(spark, "mart_upsert"))
    return spark.read.schema(S.MART_SCHEMA).parquet(folder).select(*S.MART_COLUMNS)


def history_to_mart(spark, data_dir):
    """Compute the mart from the history and upsert it into the stored mart."""
    wh = seeded_warehouse(spark, data_dir, "history_to_mart", with_mart=True, with_history=False)
    return jobs.publish_mart(spark, wh, history=history(spark, data_dir))


def assign_record_ids(spark, data_dir):
    """Surrogate ids for newly computed mart keys, above every stored id."""
    computed = mart.build_mart(history(spark, data_dir))
    return upsert.assign_record_ids(computed, stored_mart(spark, data_dir))


def stamp_audit(spark, data_dir):
    """Audit columns stamped at ``AUDIT_NOW``; rows of ``AUDIT_UPDATED_RELEASE`` count as updated."""
    stored = stored_mart(spark, data_dir)
    updated = F.col("source_load_date") == F.lit(AUDIT_UPDATED_RELEASE)
    return upsert.stamp_audit(stored, AUDIT_NOW, updated)


def replay_all_releases(spark, data_dir):
    """Every landed release in date order, each followed by the upsert."""
    wh = seeded_warehouse(spark, data_dir, "replay_all_releases", with_mart=True)
    final, _ = jobs.replay_releases(spark, wh, raw(spark, data_dir))
    return final


def ensure_tables(spark, data_dir):
    """History and stored mart of a warehouse, readable by name; what each name serves."""
    wh = seeded_warehouse(spark, data_dir, "ensure_tables", with_mart=True)
    return names.ensure_tables(spark, wh)


def mart_change_feed(spark, data_dir):
    """Every landed release carried into history and mart; the mart rows each one changed."""
    feed = changes.MartFeed(spark, seeded_warehouse(spark, data_dir, "mart_change_feed"))
    feed.start()
    landed = raw(spark, data_dir)
    for day in jobs.release_dates(landed):
        feed.carry(landed, day)
    return feed.changes()


def salvage_releases(spark, data_dir):
    """The history after every landed release was loaded with its sound rows."""
    wh = seeded_warehouse(spark, data_dir, "salvage_releases")
    salvage.salvage_releases(spark, wh, raw(spark, data_dir))
    return tables.read_history(spark, wh.history)
