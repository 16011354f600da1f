"""Forecasts of areas' rates, with ranges learned from how past forecasts would have missed.

Every past year serves as an origin: what was known then is compared with what
followed. That picks, for each number of years ahead, how far to trust the last rate
against the median of the last three, and gives the spread of the misses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagepanel import schemas as S
from vintagepanel.session import run_folder

#: Shares of the median of the last three rates to choose from; the last rate makes up the rest.
SHARES = [0.0, 0.125, 0.25, 0.375, 0.5, 0.75, 1.0]
#: Areas are dealt by forecast into this many levels of about equal size; each has its own range.
LEVELS = 5
#: Misses count relative to the forecast plus this many points, so that rates near 0 get a range too.
FLOOR = 0.25
ACCURACY = 10_000


def _origins(latest: DataFrame, first_base: int, last: int, ahead: int) -> DataFrame:
    """Per area, origin year and years ahead: last rate, median of three, and what came."""
    point = F.struct("year", F.col(S.RATE).cast("double").alias("rate"))
    series = latest.groupBy("entity").agg(F.sort_array(F.collect_list(point)).alias("points"))  # one point a year
    at = series.withColumn("origin", F.explode(F.sequence(F.col("points")[0]["year"], F.greatest(F.lit(last), F.col("points")[0]["year"]))))
    known = F.filter("points", lambda p: p["year"] <= F.col("origin"))
    recent = at.withColumn("recent", F.slice(F.reverse(known), 1, 3)["rate"])
    # Of two rates the newer one counts.
    median = F.when(F.size("recent") == 3, F.sort_array("recent")[1]).otherwise(F.col("recent")[0])
    steps = F.explode(F.sequence(F.lit(1), F.lit(ahead)))
    each = recent.select("entity", "origin", "points", F.col("recent")[0].alias("last"), median.alias("middle"), steps.alias("ahead"))
    came = F.get(F.filter("points", lambda p: p["year"] == F.col("origin") + F.col("ahead")), F.lit(0))["rate"]
    return each.select("entity", "origin", "ahead", _percent(F.col("last")).alias("last"), _percent(F.col("middle")).alias("middle"), came.alias("came"))


def _percent(rate: Column) -> Column:
    return F.least(F.greatest(rate, F.lit(0.0)), F.lit(100.0))


def forecast_rates(latest: DataFrame, ahead: int = 3, trial: int = 3, inside: float = 0.8) -> DataFrame:
    """Forecast every area for the ``ahead`` years after the latest one, and as a trial ``trial`` years earlier.

    ``latest`` holds one rate per ``entity`` and ``year``. Returns ``forecast`` and the
    range ``low`` to ``high`` that should hold the share ``inside`` of all rates, per
    ``entity``, ``base_year`` and ``year``. Nothing after ``base_year`` is used. Where no
    past case exists, as in a panel of one year, the range is the forecast itself.
    """
    spark = latest.sparkSession
    final = latest.agg(F.max("year")).first()[0] or 0
    bases = [final - trial, final]
    path = f"{run_folder(spark, 'forecasts')}/origins"
    _origins(latest, bases[0], final, ahead).write.parquet(path)
    origins = spark.read.parquet(path)
    base = F.explode(F.array(*map(F.lit, bases))).alias("base_year")
    past = origins.select("*", base).where((F.col("origin") + F.col("ahead") <= F.col("base_year")) & F.col("came").isNotNull())

    mixed = lambda share: F.col("last") + share * (F.col("middle") - F.col("last"))
    misses = [F.struct(F.avg(F.abs(F.col("came") - mixed(share))), F.lit(share).alias("share")) for share in SHARES]
    # A row for each base year and number of years ahead.
    chosen = F.broadcast(past.groupBy("base_year", "ahead").agg(F.array_min(F.array(*misses))["share"].alias("share")))

    now = origins.select("*", base).where(F.col("origin") == F.col("base_year"))
    key = ["base_year", "ahead"]
    forecast = mixed(F.coalesce("share", F.lit(0.0))).alias("forecast")
    tried = past.join(chosen, key).select(*key, "came", forecast)
    cuts = F.percentile_approx("forecast", [k / LEVELS for k in range(1, LEVELS)], ACCURACY).alias("cuts")
    levels = F.broadcast(tried.groupBy(*key).agg(cuts))
    level = F.size(F.filter("cuts", lambda cut: cut < F.col("forecast"))).alias("level")
    scale = F.col("forecast") + FLOOR
    edge = (1 - inside) / 2
    spread = F.percentile_approx((F.col("came") - F.col("forecast")) / scale, [edge, 1 - edge], ACCURACY).alias("spread")
    ranges = F.broadcast(tried.join(levels, key).select("*", level).groupBy(*key, "level").agg(spread))
    rows = now.join(chosen, key, "left").select("entity", *key, forecast).join(levels, key, "left").select("*", level)
    end = lambda k: _percent(F.col("forecast") + F.coalesce(F.col("spread")[k], F.lit(0.0)) * scale)
    return rows.join(ranges, [*key, "level"], "left").select(
        "entity",
        "base_year",
        (F.col("base_year") + F.col("ahead")).alias("year"),
        "forecast",
        F.least(end(0), "forecast").alias("low"),
        F.greatest(end(1), "forecast").alias("high"),
    )
