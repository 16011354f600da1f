"""Validating and profiling releases while their rows arrive on a stream.

Rows of landed releases arrive as files in a folder, in any order, a
release possibly spread over several arrivals. Two jobs keep running
results per release:

:class:`ReleaseGateStream`
    the counts of :func:`~vintagepanel.operators.checks.release_gate`
    (rows, rows without a year, rows breaking each column rule, repeated
    keys) and the verdict whether the release may be loaded;
:class:`ReleaseProfileStream`
    the profile of :func:`~vintagepanel.operators.profiles.extract_profile`
    (rows, distinct names, year range, mean rate).

Both use Spark's built-in stateful streaming aggregations, whose state is
partitioned by key across executors and saved in the checkpoint folder,
so a restart resumes from saved progress. Additive counters are one
aggregation per release (partially aggregated inside each task before the
shuffle, so a large release is no hot spot). Repeated keys and distinct
names need per-key state: the gate keeps a running count per
``(release, entity, year)`` and records the keys seen twice; the profile
de-duplicates ``(release, entity)`` and counts the survivors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from vintagepanel import schemas as S
from vintagepanel.operators.checks import RULES, rule_conditions
from vintagepanel.streaming.batches import all_batches, latest_batch, write_batch

GATE_COUNTERS = (
    "load_date string, rows bigint, no_year bigint, null_entity bigint, long_entity bigint, "
    "long_code bigint, rate_overflow bigint"
)
REPEATED = "load_date string, entity string, year int, n bigint"
PROFILE_COUNTERS = (
    "load_date string, total_rows bigint, min_year int, max_year int, rate_sum double, rate_count bigint"
)
COUNTRIES = "load_date string, countries bigint"


def _source(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    reader: DataStreamReader = spark.readStream.schema(S.RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(query_df: DataFrame, mode: str, sink, checkpoint: str, available_now: bool):
    writer = query_df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


class ReleaseGateStream:
    """Running release gate over landed rows arriving in ``source``.

    ``state_root`` (on shared storage) holds the checkpoints and the
    per-batch results; restarting with the same folder resumes.
    """

    def __init__(self, spark: SparkSession, source: str, state_root: str, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source = source
        self.root = state_root.rstrip("/")
        self.max_files = max_files_per_trigger

    def _counters(self) -> DataFrame:
        rows = _source(self.spark, self.source, self.max_files)
        has_year = F.col("year").isNotNull()
        conds = rule_conditions()
        return rows.groupBy("load_date").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~has_year).alias("no_year"),
            *[F.count_if(has_year & cond).alias(name) for name, cond in conds.items()],
        )

    def _key_counts(self) -> DataFrame:
        rows = _source(self.spark, self.source, self.max_files).where(F.col("year").isNotNull())
        return rows.groupBy("load_date", "entity", "year").agg(F.count(F.lit(1)).alias("n"))

    def start(self, available_now: bool = True):
        """Start both streaming queries; returns them."""
        repeated_root = f"{self.root}/repeated"
        counters_root = f"{self.root}/counters"

        def keep_repeated(batch: DataFrame, batch_id: int) -> None:
            # Updated keys arrive with their running count; keys seen twice
            # are recorded (a key may be recorded again in a later batch).
            write_batch(batch.where(F.col("n") > 1), repeated_root, batch_id)

        def keep_counters(batch: DataFrame, batch_id: int) -> None:
            # Complete mode: the batch holds every release's running counts.
            write_batch(batch, counters_root, batch_id)
            # Running verdict per release with the repeated keys seen so far.
            write_batch(self.verdicts(), f"{self.root}/verdicts", batch_id)

        keys = _run(self._key_counts(), "update", keep_repeated, f"{self.root}/checkpoints/keys", available_now)
        counters = _run(self._counters(), "complete", keep_counters, f"{self.root}/checkpoints/counters", available_now)
        return [keys, counters]

    def run_available(self) -> DataFrame:
        """Process everything that has arrived, then return the verdicts."""
        for query in self.start(available_now=True):
            query.awaitTermination()
        return self.verdicts()

    def verdicts(self) -> DataFrame:
        """Current verdict per release from the saved results."""
        counters = latest_batch(self.spark, f"{self.root}/counters", GATE_COUNTERS)
        repeated = (
            all_batches(self.spark, f"{self.root}/repeated", REPEATED)
            .select("load_date", "entity", "year")
            .distinct()
            .groupBy("load_date")
            .agg(F.count(F.lit(1)).alias("repeated_keys"))
        )
        gate = counters.join(repeated, "load_date", "left").fillna(0, ["repeated_keys"])
        ok = F.lit(True)
        for name in RULES + ["repeated_keys"]:
            ok = ok & (F.col(name) == 0)
        return gate.select("load_date", "rows", "no_year", *RULES, "repeated_keys", ok.alias("valid"))


class ReleaseProfileStream:
    """Running profile per release over landed rows arriving in ``source``."""

    def __init__(self, spark: SparkSession, source: str, state_root: str, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source = source
        self.root = state_root.rstrip("/")
        self.max_files = max_files_per_trigger

    def start(self, available_now: bool = True):
        rows = _source(self.spark, self.source, self.max_files)
        counters = rows.groupBy("load_date").agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.min("year").alias("min_year"),
            F.max("year").alias("max_year"),
            F.sum(S.RAW_RATE).alias("rate_sum"),
            F.count(S.RAW_RATE).alias("rate_count"),
        )
        names = (
            _source(self.spark, self.source, self.max_files)
            .where(F.col("entity").isNotNull())
            .dropDuplicates(["load_date", "entity"])
            .groupBy("load_date")
            .agg(F.count(F.lit(1)).alias("countries"))
        )
        counters_root, names_root = f"{self.root}/counters", f"{self.root}/countries"
        return [
            _run(counters, "complete", lambda b, i: write_batch(b, counters_root, i), f"{self.root}/checkpoints/counters", available_now),
            _run(names, "complete", lambda b, i: write_batch(b, names_root, i), f"{self.root}/checkpoints/countries", available_now),
        ]

    def run_available(self) -> DataFrame:
        for query in self.start(available_now=True):
            query.awaitTermination()
        return self.profile()

    def profile(self) -> DataFrame:
        counters = latest_batch(self.spark, f"{self.root}/counters", PROFILE_COUNTERS)
        names = latest_batch(self.spark, f"{self.root}/countries", COUNTRIES)
        joined = counters.join(names, "load_date", "left")
        return joined.select(
            "load_date",
            "total_rows",
            F.coalesce("countries", F.lit(0)).cast("bigint").alias("countries"),
            "min_year",
            "max_year",
            F.when(F.col("rate_count") > 0, F.round(F.col("rate_sum") / F.col("rate_count"), 2)).alias(
                "avg_unemployment"
            ),
        )
