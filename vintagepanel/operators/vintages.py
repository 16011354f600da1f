"""Headline figures of every year as each past release gave them.

Rebuilding the panel of every release would multiply it by their number. Instead,
each value carries the releases in which it was in force:

* sums and counts change only where a value begins or ends, so those changes are
  added up and summed along the releases;
* for the highest rate, the stretch of releases is cut into blocks of 1, 2, 4, 8 and
  so on, a few a value. Blocks keep one maximum each, and a release looks up the
  maxima of the blocks that hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vintagepanel import schemas as S
from vintagepanel.functions.columns import decimal_mean, micro_units, round_ratio_half_away, scaled

_WIDE = "decimal(38,0)"


def blocks(start: Column, end: Column, n: int) -> Column:
    """Blocks of releases that make up ``[start, end)``: each one's ``size`` and ``place`` among those of its size.

    ``n`` is the number of releases.
    """
    taken = []
    for level in range(max(n, 1).bit_length()):
        size = 1 << level
        first, last = F.ceil(start / size).cast("int"), F.floor(end / size).cast("int")
        block = lambda place: F.struct(F.lit(size).alias("size"), place.alias("place"))
        taken.append(F.when((first < last) & (first % 2 == 1), block(first)))
        taken.append(F.when((first < last) & (last % 2 == 1), block(last - 1)))
    return F.array_compact(F.array(*taken))


def headline_vintages(periods: DataFrame, releases: list) -> DataFrame:
    """Mean rate, areas and worst area per year, as known at each release.

    ``periods`` are validity periods as ``condense_history`` gives them, read three
    times; ``releases`` are all release dates in order. ``since_first`` is how far the
    mean has moved since the first release that had the year. A year stays once it is
    known, also where a release brings nothing for it.
    """
    n = len(releases)
    spark = periods.sparkSession
    if not n:
        return spark.createDataFrame([], "load_date date, year int, world_avg decimal(10,2), country_count bigint, worst_entity string, worst_rate decimal(10,6), since_first decimal(10,2)")
    dates = F.array(*[F.lit(day) for day in releases])
    place = lambda day: (F.array_position(dates, F.col(day)) - 1).cast("int")
    values = periods.select("entity", "year", S.RATE, place("valid_from").alias("start"), F.coalesce(place("valid_to"), F.lit(n)).alias("end"))

    micro = micro_units(F.col(S.RATE))
    turn = lambda at, sign: F.struct(F.col(at).alias("at"), (micro * sign).alias("micro"), F.lit(sign).alias("areas"))
    turns = values.select("year", F.inline(F.array(turn("start", 1), turn("end", -1)))).where(F.col("at") < n)
    turns = turns.groupBy("year", "at").agg(F.sum("micro").alias("micro"), F.sum("areas").alias("areas"))
    # From here on, one row a year and release.
    known = turns.groupBy("year").agg(F.min("at").alias("first"))
    known = known.select("year", F.explode(F.sequence("first", F.lit(n - 1))).alias("at"))
    along = Window.partitionBy("year").orderBy("at")
    totals = known.join(turns, ["year", "at"], "left").select(
        "year", "at", F.sum("micro").over(along).cast(_WIDE).alias("micro"), F.sum("areas").over(along).alias("areas")
    )
    then = totals.select("*", F.first("micro").over(along).alias("micro_0"), F.first("areas").over(along).cast(_WIDE).alias("areas_0"))
    areas = F.col("areas").cast(_WIDE)
    moved = round_ratio_half_away(F.col("micro") * F.col("areas_0") - F.col("micro_0") * areas, areas * F.col("areas_0") * F.lit(10**4))

    tops = values.select("year", S.RATE, F.inline(blocks(F.col("start"), F.col("end"), n)))
    tops = tops.groupBy("year", "size", "place").agg(F.max(S.RATE).alias(S.RATE))
    held = F.sequence(F.col("place") * F.col("size"), (F.col("place") + 1) * F.col("size") - 1)
    tops = tops.select("year", S.RATE, F.explode(held).alias("at")).groupBy("year", "at").agg(F.max(S.RATE).alias(S.RATE))
    in_force = (F.col("at") >= F.col("start")) & (F.col("at") < F.col("end"))
    worst = values.join(tops, ["year", S.RATE]).where(in_force).groupBy("year", "at", S.RATE).agg(F.min("entity").alias("worst_entity"))

    return then.join(worst, ["year", "at"]).select(
        F.element_at(dates, F.col("at") + 1).alias("load_date"),
        "year",
        decimal_mean(F.col("micro"), F.col("areas"), 2, "decimal(10,2)").alias("world_avg"),
        F.col("areas").cast("bigint").alias("country_count"),
        "worst_entity",
        F.col(S.RATE).alias("worst_rate"),
        scaled(moved, 2, "decimal(10,2)").alias("since_first"),
    )
