"""Delivered rates that can't be right, judged by the area's other deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vintagepanel import schemas as S
from vintagepanel.functions.columns import MICRO

#: Rates are shares of the labour force in percent.
LOWEST, HIGHEST = 0, 100
#: A rate this many times its expected value, or that part of it, is still plausible.
FACTOR = 3


def suspect_rates(history: DataFrame) -> DataFrame:
    """Rows of the history with an impossible or implausible rate.

    A rate outside 0 to 100 is ``impossible``. One that is over three times, or under
    a third of, the median of all possible rates delivered for the same area and the
    years around is ``out_of_line``. ``shown`` tells whether the panel takes its value
    from this row; ``sound_rate`` is the newest value without either fault, NULL where
    there is none. Rows without a rate are left out.

    The versions of an area-year, one a release at most, are gathered in a row, so
    medians, newest versions and the rows to return come from one exchange by area.
    """
    possible = lambda micro: (micro >= LOWEST * MICRO) & (micro <= HIGHEST * MICRO)
    version = F.struct("load_date", S.RATE, (F.col(S.RATE) * MICRO).cast("bigint").alias("micro"))
    rows = history.where(F.col(S.RATE).isNotNull()).repartition("entity")
    yearly = rows.groupBy("entity", "year").agg(F.sort_array(F.collect_list(version)).alias("versions"))
    near = Window.partitionBy("entity").orderBy("year").rangeBetween(-1, 1)
    around = F.flatten(F.collect_list(F.filter(F.col("versions.micro"), possible)).over(near))
    n = F.size("around")
    # Twice the median, so that the mean of two middle values stays a whole number.
    doubled = F.when(n > 0, F.get("around", F.floor((n - 1) / 2).cast("int")) + F.get("around", F.floor(n / 2).cast("int")))

    def reason(micro):
        far = (2 * micro > FACTOR * F.col("doubled")) | (2 * FACTOR * micro < F.col("doubled"))
        return F.when(~possible(micro), "impossible").when(far, "out_of_line")

    judged = yearly.withColumn("around", F.sort_array(around)).withColumn("doubled", doubled)
    sound = F.filter("versions", lambda v: reason(v["micro"]).isNull())
    return (
        judged.select(
            "entity",
            "year",
            (F.col("doubled") / (2 * MICRO)).alias("expected_rate"),
            F.get(sound, F.size(sound) - 1)[S.RATE].alias("sound_rate"),
            F.element_at("versions", -1)["load_date"].alias("newest"),
            F.explode(F.filter(F.transform("versions", lambda v: v.withField("reason", reason(v["micro"]))), lambda v: v["reason"].isNotNull())).alias("v"),
        )
        .select("v.load_date", "entity", "year", f"v.{S.RATE}", "v.reason", "expected_rate", (F.col("v.load_date") == F.col("newest")).alias("shown"), "sound_rate")
    )
