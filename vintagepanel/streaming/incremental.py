"""Carrying newly landed releases into the history as they arrive.

Landed snapshots (``load_date=D`` folders under the warehouse's snapshot
root) are watched by a file stream. A micro-batch only signals that
something arrived: the job then lists the snapshot folders whose write
has committed, skips the releases already handled (a progress marker per
release) and handles the others in date order, each as a whole release:
validate, replace its date in the history and, when valid, upsert the
mart. A rejected release is recorded as such and never loaded.

Because the snapshot folder, not the micro-batch, is the unit of work, a
release split over several micro-batches is still loaded whole, and a
restart at any point neither skips nor repeats a release: the stream
resumes from its checkpoint and the markers say what is done.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagepanel import schemas as S
from vintagepanel.plans import jobs
from vintagepanel.sources import files
from vintagepanel.sources import snapshots as snap
from vintagepanel.sources import tables

PROGRESS = "load_date string, valid boolean, rows bigint, violations string"


class IncrementalReleaseLoader:
    """Stream-driven, restartable release loading for one warehouse."""

    def __init__(self, spark: SparkSession, wh: jobs.Warehouse, upsert_mart: bool = True):
        self.spark = spark
        self.wh = wh
        self.upsert_mart = upsert_mart
        self.markers = wh.progress("incremental")

    def _marker(self, day: str) -> str | None:
        """Progress folder of the snapshot now landed for ``day``; None if none is committed.

        Landing a date again, as a correction does, gives it a new marker.
        """
        landed = files.modified(self.spark, f"{snap.snapshot_folder(self.wh.snapshots, day)}/_SUCCESS")
        return None if landed is None else f"{self.markers}/load_date={day}/landed={landed}"

    def pending(self) -> list[str]:
        """Dates whose committed snapshot isn't handled yet, ascending."""
        out = []
        for day in snap.snapshot_dates(self.spark, self.wh.snapshots):
            marker = self._marker(day)
            if marker and not files.exists(self.spark, f"{marker}/_SUCCESS"):
                out.append(day)
        return out

    def handle_pending(self, run_time: dt.datetime | None = None) -> list[jobs.LoadResult]:
        """Load every pending release in date order."""
        results = []
        for day in self.pending():
            # Taken before reading: a correction that lands meanwhile stays pending.
            marker = self._marker(day)
            raw = snap.read_snapshot(self.spark, self.wh.snapshots, day)
            result = jobs.load_release(self.spark, self.wh, raw, day, run_time)
            if result.valid and self.upsert_mart:
                jobs.publish_mart(self.spark, self.wh, run_time)
            violations = ",".join(f"{k}={v}" for k, v in result.violations.items() if v)
            self.spark.createDataFrame([(day, result.valid, result.rows, violations)], PROGRESS).write.mode(
                "errorifexists"
            ).parquet(marker)
            results.append(result)
        return results

    def start(self, available_now: bool = True):
        """Start the file stream that triggers :meth:`handle_pending`."""
        schema = S.RAW_SCHEMA
        stream = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", 64).parquet(self.wh.snapshots)

        def on_arrival(batch: DataFrame, batch_id: int) -> None:
            self.handle_pending()

        writer = (
            stream.select("load_date")
            .writeStream.foreachBatch(on_arrival)
            .option("checkpointLocation", self.wh.progress("incremental-stream"))
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
        return writer.start()

    def run_available(self) -> DataFrame:
        """Handle everything landed so far and return the history table."""
        self.start(available_now=True).awaitTermination()
        # Releases whose folder committed after the last micro-batch started.
        self.handle_pending()
        return tables.read_history(self.spark, self.wh.history)

    def handled(self) -> DataFrame:
        """One row per release whose landed snapshot is handled: validity, rows and broken rules."""
        folders = [self._marker(d) for d in snap.snapshot_dates(self.spark, self.wh.snapshots)]
        done = [f for f in folders if f and files.exists(self.spark, f"{f}/_SUCCESS")]
        if not done:
            return self.spark.createDataFrame([], PROGRESS)
        return self.spark.read.schema(PROGRESS).parquet(*done)

    def rejected(self) -> DataFrame:
        """Releases rejected whole, with the rules they broke."""
        return self.handled().where(~F.col("valid"))
