"""End-to-end warehouse jobs.

A warehouse is one root folder (on storage every executor can reach):

``raw/snapshots/load_date=D/``        landed releases (GZIP Parquet)
``ods/fct_unemployment/load_date=D/`` the history, partitioned by release
``dm/unemployment_analysis/version=N/`` the stored mart, one folder per upsert
``dm/panel/version=N/``               the newest versions that the mart was built from
``dm/views/<name>/version=N/``        the three dashboard views
``reports/<name>/``                   counts and statistics that each load found
``_staging/``                         copies staged before a replacement
``_progress/``                        markers of finished steps of long jobs

The monthly run for a release date ``D`` is::

    land_extract  -> load_release (validate, stage, replace D)
                  -> publish_mart (build from all history, upsert, new version)
                  -> refresh_views (check keys, new versions)

An invalid release stops the run after validation, so history, mart and
views stay as they were. Rerunning the same release gives the same
business values and the same record ids.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagepanel import schemas as S
from vintagepanel.operators.checks import release_gate, violation_counts
from vintagepanel.operators.conform import cast_to_history, conform, drop_missing_year, stamp_created
from vintagepanel.operators.profiles import entity_stats, extract_profile, latest_rates, load_counts
from vintagepanel.plans.mart import build_mart
from vintagepanel.plans.panel import mart_of, newest_panel
from vintagepanel.plans.upsert import mart_upsert, partitioned_by_entity
from vintagepanel.plans.views import dashboard_views
from vintagepanel.sources import files
from vintagepanel.sources import snapshots as snap
from vintagepanel.sources import tables
from vintagepanel.sources.extract import read_extract


def utc_now() -> dt.datetime:
    """The run time: current UTC wall clock without zone, to the second."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one warehouse."""

    root: str

    @property
    def snapshots(self) -> str:
        return f"{self.root}/raw/snapshots"

    @property
    def history(self) -> str:
        return f"{self.root}/ods/fct_unemployment"

    @property
    def mart(self) -> str:
        return f"{self.root}/dm/unemployment_analysis"

    @property
    def panel(self) -> str:
        return f"{self.root}/dm/panel"

    def view(self, name: str) -> str:
        return f"{self.root}/dm/views/{name}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def staging(self, what: str) -> str:
        return f"{self.root}/_staging/{what}-{uuid.uuid4().hex[:12]}"

    def progress(self, job: str) -> str:
        return f"{self.root}/_progress/{job}"


def seed_warehouse(wh: Warehouse, history: DataFrame, mart: DataFrame | None = None) -> None:
    """Create the history (and optionally the mart) from existing rows."""
    tables.create_history(history, wh.history)
    if mart is not None:
        tables.write_version(mart.select(*S.MART_COLUMNS), wh.mart)


# --------------------------------------------------------------- reports


def store_report(wh: Warehouse, name: str, report: DataFrame, load_date, run_time: dt.datetime) -> DataFrame:
    """Keep what a load found about a release; each run adds its own folder."""
    spark = report.sparkSession
    run = f"{run_time:%Y-%m-%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    folder = f"{wh.report(name)}/release={load_date}/run={run}"
    report.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(report.schema).parquet(folder)


def read_report(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    """A report of every release's last run, with the ``release`` and ``run`` it belongs to."""
    rows = spark.read.parquet(wh.report(name))
    last = rows.groupBy("release").agg(F.max("run").alias("run"))  # one row a release
    return rows.join(last, ["release", "run"])


# ------------------------------------------------------------------ land


@dataclass
class Landing:
    snapshot: DataFrame
    profile: DataFrame
    latest: DataFrame


def land_extract(spark: SparkSession, wh: Warehouse, csv_path: str, load_date: str) -> Landing:
    """Land one CSV extract as the dated snapshot of ``load_date``."""
    extract = read_extract(spark, csv_path)
    snap.write_snapshot(snap.stamp_load_date(extract, load_date), wh.snapshots, load_date)
    landed = snap.read_snapshot(spark, wh.snapshots, load_date)
    now = utc_now()
    return Landing(
        landed,
        store_report(wh, "extract_profile", extract_profile(landed), load_date, now),
        store_report(wh, "latest_rates", latest_rates(landed, load_date), load_date, now),
    )


# ------------------------------------------------------------------ load


@dataclass
class LoadResult:
    load_date: dt.date
    valid: bool
    violations: dict[str, int]
    rows: int = 0
    counts: DataFrame | None = field(default=None, repr=False)
    entities: DataFrame | None = field(default=None, repr=False)


def load_release(
    spark: SparkSession, wh: Warehouse, raw: DataFrame, load_date, run_time: dt.datetime | None = None
) -> LoadResult:
    """Validate one landed release and reload it idempotently into history.

    ``raw`` holds landed rows (raw snapshot columns); only those of
    ``load_date`` are used. Nothing is written when a rule is broken.
    """
    day = dt.date.fromisoformat(load_date) if isinstance(load_date, str) else load_date
    rows = drop_missing_year(conform(raw.where(F.col("load_date") == F.lit(day.isoformat()))))
    violations = violation_counts(rows, S.RATE)
    if any(violations.values()):
        return LoadResult(day, False, violations)
    run_time = run_time or utc_now()
    typed = stamp_created(cast_to_history(rows), run_time)
    count = tables.replace_release(spark, wh.history, typed, day, wh.staging(f"history-{day}"))
    history = tables.read_history(spark, wh.history)
    return LoadResult(
        day,
        True,
        violations,
        count,
        store_report(wh, "load_counts", load_counts(raw, history, day), day, run_time),
        store_report(wh, "entity_stats", entity_stats(history, day), day, run_time),
    )


# ------------------------------------------------------------------ mart


def publish_mart(
    spark: SparkSession, wh: Warehouse, run_time: dt.datetime | None = None, history: DataFrame | None = None
) -> DataFrame:
    """Build the mart from the whole history and upsert it as a new version.

    ``history`` defaults to the warehouse's history table. Its newest versions are
    stored, so that the next run only looks at releases loaded since.
    """
    computed = mart_of(newest_panel(spark, wh.history, wh.panel)) if history is None else build_mart(history)
    if tables.latest_version_path(spark, wh.mart) is None:
        stored = spark.createDataFrame([], S.MART_SCHEMA)
    else:
        stored = tables.read_bucketed(spark, wh.mart, S.MART_SCHEMA)
    merged = mart_upsert(stored, computed, run_time or utc_now())
    with partitioned_by_entity(spark):
        folder = tables.write_bucketed(merged, wh.mart)
    return spark.read.schema(S.MART_SCHEMA).parquet(folder).select(*S.MART_COLUMNS)


class RepeatedKeyError(RuntimeError):
    """A view would repeat a key and is not published."""


_VIEW_KEYS = {S.TOP_VIEW: ["entity", "year"], S.TRENDS_VIEW: ["entity", "year"], S.CATEGORY_VIEW: ["unemployment_category", "year"]}


def refresh_views(spark: SparkSession, wh: Warehouse, current_only: bool = True) -> DataFrame:
    """Recompute the three views from the stored mart and publish them.

    Each view is staged first; a view with a repeated key raises
    :class:`RepeatedKeyError` and is not published. Returns one row per
    view: name, rows and the published folder.
    """
    mart = tables.read_mart(spark, wh.mart)
    published = []
    for name, view in dashboard_views(mart, current_only).items():
        staging = wh.staging(f"view-{name}")
        view.write.mode("errorifexists").parquet(staging)
        staged = spark.read.parquet(staging)
        # One pass over the staged view gives its size and its most repeated key.
        per_key = staged.groupBy(*_VIEW_KEYS[name]).agg(F.count(F.lit(1)).alias("n"))
        rows, most = per_key.agg(F.sum("n"), F.max("n")).first()
        if most is not None and most > 1:
            raise RepeatedKeyError(f"view {name} repeats a key; not published")
        folder = tables.write_version(staged, wh.view(name))
        published.append((name, int(rows or 0), folder))
    return spark.createDataFrame(published, "view string, rows bigint, folder string")


def read_view(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    return tables.read_latest(spark, wh.view(name))


# ------------------------------------------------------------ whole runs


def run_release(
    spark: SparkSession, wh: Warehouse, csv_path: str, load_date: str, run_time: dt.datetime | None = None
) -> tuple[LoadResult, DataFrame | None]:
    """One release end to end.

    Returns the verdict on the release and the stored mart after the run, which
    is None where a rejected release is the first one.
    """
    run_time = run_time or utc_now()
    landing = land_extract(spark, wh, csv_path, load_date)
    result = load_release(spark, wh, landing.snapshot, load_date, run_time)
    if result.valid:
        publish_mart(spark, wh, run_time)
        refresh_views(spark, wh)
    stored = result.valid or files.exists(spark, wh.mart)
    return result, tables.read_mart(spark, wh.mart) if stored else None


def release_dates(raw: DataFrame) -> list[str]:
    """Release dates present in landed rows, ascending (one value each)."""
    return sorted(r[0] for r in raw.select("load_date").distinct().collect())


def replay_releases(
    spark: SparkSession, wh: Warehouse, raw: DataFrame, run_time: dt.datetime | None = None
) -> tuple[DataFrame, list[LoadResult]]:
    """Apply every landed release in date order, each followed by an upsert."""
    results = []
    for day in release_dates(raw):
        result = load_release(spark, wh, raw, day, run_time)
        results.append(result)
        if result.valid:
            publish_mart(spark, wh, run_time)
    return tables.read_mart(spark, wh.mart), results


def _done(spark: SparkSession, folder: str) -> bool:
    return files.exists(spark, f"{folder}/_SUCCESS")


def rebuild_history(
    spark: SparkSession,
    wh: Warehouse,
    snapshot_root: str,
    run_time: dt.datetime | None = None,
    releases_per_pass: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Reload every landed snapshot into the history, as after a lost warehouse.

    Releases are taken in date order, ``releases_per_pass`` at a time (all
    at once by default). A pass validates its releases with one
    aggregation, writes every valid one with a single dynamic-partition
    write (each release replaces only its own date) and then records one
    progress row per release under ``_progress/rebuild`` (one folder per
    release date, moved into place when the write commits). A rerun skips
    recorded releases, so it resumes where a failed run stopped and yields
    the same table. Returns the history and one row per handled release.
    """
    marker_root = wh.progress("rebuild")
    if not files.exists(spark, wh.history):
        tables.create_history(spark.createDataFrame([], S.HISTORY_SCHEMA), wh.history)
    recorded = set(snap.snapshot_dates(spark, marker_root))
    pending = [d for d in snap.snapshot_dates(spark, snapshot_root) if d not in recorded]
    step = releases_per_pass or max(len(pending), 1)
    stamp = run_time or utc_now()
    for start in range(0, len(pending), step):
        chunk = pending[start : start + step]
        landed = snap.read_snapshots(spark, snapshot_root).where(F.col("load_date").isin(chunk))
        rows = drop_missing_year(conform(landed))
        # One row per release of this pass.
        verdicts = {r["load_date"]: r for r in release_gate(rows, S.RATE).collect()}
        valid = [d for d in chunk if d in verdicts and verdicts[d]["valid"]]
        if valid:
            typed = stamp_created(cast_to_history(rows.where(F.col("load_date").isin(valid))), stamp)
            tables.write_releases(tables.by_release(typed), wh.history, "overwrite")
        progress = []
        for day in chunk:
            verdict = verdicts.get(day)
            if verdict is None:  # no row with a year: the release is empty, and so is its date
                tables.delete_release(spark, wh.history, day)
            ok = day in valid or verdict is None
            progress.append((day, ok, int(verdict["rows"]) if verdict is not None and ok else 0))
        # One small write records the whole pass (bounded by the pass size).
        (
            spark.createDataFrame(progress, REBUILD_PROGRESS)
            .coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_date")
            .parquet(marker_root)
        )
    progress_rows = (
        spark.read.schema(REBUILD_PROGRESS).parquet(marker_root)
        if files.exists(spark, marker_root)
        else spark.createDataFrame([], REBUILD_PROGRESS)
    )
    return tables.read_history(spark, wh.history), progress_rows.select("load_date", "valid", "rows")


REBUILD_PROGRESS = "load_date string, valid boolean, rows bigint"
