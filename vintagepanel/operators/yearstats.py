"""Per-year statistics of a panel without one giant window per year.

The yearly mean, the rank (1 = highest) and the percent rank of every
observation are classically three windows ``PARTITION BY year``. A panel
has only a few dozen years while the number of entities grows with the
data, so such windows run in a few dozen tasks however large the cluster.

Here the same figures come from aggregates that parallelise:

1. ``counts``  - rows per ``(year, rate)``, a hash aggregation with a
   map-side partial step (a hot rate value collapses before the shuffle);
2. ``buckets`` - totals per ``(year, floor(rate))``: a few thousand rows;
   a running sum over them gives the rows below each bucket;
3. inside a bucket a running sum over the distinct rates gives the rows
   below each rate. A bucket spans one unit of rate and rates have six
   decimals, so a bucket never holds more than a million distinct values:
   the window partitions are bounded whatever the data size.

Joining the per-rate figures back onto the observations on
``(year, rate)`` gives rank and percent rank; a rate shared by very many
rows is a skewed join key that adaptive execution splits.
All sums are exact integers (rates in millionths), so the published
decimals are rounded exactly once.

Where only the yearly mean is wanted, its one row a year is broadcast instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagepanel import schemas as S
from vintagepanel.functions import columns as C

_BUCKET = "__rate_bucket"


def value_counts(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Rows per ``(group..., value)`` among non-null values, with the bucket."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*group, value)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn(_BUCKET, F.floor(F.col(value)))
    )


def value_positions(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per ``(group..., value)``: rows strictly below and above, group totals.

    Output columns: ``group..., value, n, lower, higher, year_n,
    year_micro`` where ``year_n`` counts the group's non-null values and
    ``year_micro`` is their exact sum in millionths (``value`` is a
    decimal with at most six places).
    """
    counts = value_counts(df, group, value)
    micro = C.micro_units(F.col(value)) * F.col("n")

    buckets = counts.groupBy(*group, _BUCKET).agg(
        F.sum("n").alias("bucket_n"), F.sum(micro).alias("bucket_micro")
    )
    whole_group = Window.partitionBy(*group)
    below_bucket = Window.partitionBy(*group).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        *group,
        _BUCKET,
        F.coalesce(F.sum("bucket_n").over(below_bucket), F.lit(0)).alias("below_bucket"),
        F.sum("bucket_n").over(whole_group).alias("year_n"),
        F.sum("bucket_micro").over(whole_group).alias("year_micro"),
    )

    below_value = Window.partitionBy(*group, _BUCKET).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    within = counts.select(
        *group,
        value,
        _BUCKET,
        "n",
        F.coalesce(F.sum("n").over(below_value), F.lit(0)).alias("below_in_bucket"),
    )
    lower = F.col("below_bucket") + F.col("below_in_bucket")
    return within.join(buckets, [*group, _BUCKET]).select(
        *group,
        value,
        "n",
        lower.alias("lower"),
        (F.col("year_n") - lower - F.col("n")).alias("higher"),
        "year_n",
        "year_micro",
    )


def rate_positions(panel: DataFrame, year: str = "year", rate: str = S.RATE) -> DataFrame:
    """:func:`value_positions` of the rate within each year."""
    return value_positions(panel, [year], rate)


def year_totals(panel: DataFrame, year: str = "year", rate: str = S.RATE) -> DataFrame:
    """Per year: number of non-null rates and their exact sum in millionths."""
    return (
        panel.where(F.col(rate).isNotNull())
        .groupBy(year)
        .agg(F.count(F.lit(1)).alias("year_n"), F.sum(C.micro_units(F.col(rate))).alias("year_micro"))
    )


def with_positions(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """``df`` plus, per row, the rows of its group with a lower and a higher
    value, the group's count of values and their exact sum in millionths."""
    positions = value_positions(df, group, value).drop("n")
    return df.join(positions, [*group, value], "left")


def with_year_means(panel: DataFrame, year: str = "year", rate: str = S.RATE) -> DataFrame:
    """Attach ``global_avg_year`` and ``diff_from_global_avg`` only.

    The totals have one row a year, so they are broadcast and the panel keeps
    its partitioning.
    """
    return panel.join(F.broadcast(year_totals(panel, year, rate)), year, "left").select(
        *[panel[c] for c in panel.columns], *_mean_columns(rate)
    )


def _mean_columns(rate: str) -> list[Column]:
    return [
        C.decimal_mean(F.col("year_micro"), F.col("year_n")).alias("global_avg_year"),
        C.mean_deviation_value(C.micro_units(F.col(rate)), F.col("year_micro"), F.col("year_n")).alias(
            "diff_from_global_avg"
        ),
    ]


def with_year_statistics(panel: DataFrame, year: str = "year", rate: str = S.RATE) -> DataFrame:
    """Attach ``global_avg_year, diff_from_global_avg, rank_by_year,
    percentile_by_year`` (published types) to every row of ``panel``.

    ``panel`` holds one row per entity and year with a non-null rate.
    """
    joined = with_positions(panel, [year], rate)
    return joined.select(
        *[F.col(c) for c in panel.columns],
        *_mean_columns(rate),
        (F.col("higher") + F.lit(1)).cast("int").alias("rank_by_year"),
        C.percent_rank_value(F.col("lower"), F.col("year_n")).alias("percentile_by_year"),
    )
