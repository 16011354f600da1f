"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF.

Exact rounding
--------------
Means, deviations and percentiles are published as short decimals rounded
half away from zero. Spark's ``avg`` of a ``DECIMAL(10,6)`` already rounds
at ten places, so rounding that value again can land on the wrong side of
a half. Instead the jobs carry exact integer sums (rates in millionths)
and round the exact ratio once with :func:`round_ratio_half_away`.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from vintagepanel import schemas as S

#: Rates carry six decimals, so a rate times this is an exact integer.
MICRO = 1_000_000

_WHOLE = "decimal(38,0)"


def band(rate: Column) -> Column:
    """Rate band label; a rate equal to a cut falls in the higher band."""
    expr = None
    for cut, label in S.BAND_CUTS:
        cond = rate < F.lit(cut)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(S.TOP_BAND))


def trend(rate: Column, prev: Column) -> Column:
    """Trend label comparing unrounded values with the previous observation."""
    return (
        F.when(prev.isNull(), F.lit(S.TREND_NONE))
        .when(rate < prev, F.lit(S.TREND_DOWN))
        .when(rate > prev, F.lit(S.TREND_UP))
        .otherwise(F.lit(S.TREND_FLAT))
    )


def change(rate: Column, prev: Column) -> Column:
    """Change in percentage points from the previous observation (exact)."""
    return rate - prev


def deviation(rate: Column, mean: Column) -> Column:
    """Distance of a rate from a mean (exact when both are decimals)."""
    return rate - mean


def micro_units(rate: Column) -> Column:
    """A ``DECIMAL(10,6)`` rate as an exact whole number of millionths."""
    return (rate * F.lit(MICRO)).cast(_WHOLE)


def whole_divide(numerator: Column, denominator: Column) -> Column:
    """``floor(a / b)`` for whole numbers ``a >= 0`` and ``b > 0``, exactly.

    ``a - a % b`` is an exact multiple of ``b``, so the decimal division
    that follows has nothing to round.
    """
    a = numerator.cast(_WHOLE)
    b = denominator.cast(_WHOLE)
    return ((a - a % b) / b).cast("bigint")


def round_ratio_half_away(numerator: Column, denominator: Column) -> Column:
    """Exact ``round(p / q)`` to a whole number, halves away from zero.

    ``p`` and ``q`` are whole numbers and ``q > 0``; the result is a
    ``bigint`` computed as ``sign(p) * floor((2|p| + q) / (2q))``.
    """
    p = numerator.cast(_WHOLE)
    q = denominator.cast(_WHOLE)
    magnitude = whole_divide(F.abs(p) * F.lit(2) + q, q * F.lit(2))
    return F.when(p < 0, -magnitude).otherwise(magnitude)


def scaled(units: Column, places: int, type_name: str) -> Column:
    """Whole ``units`` of ``10**-places`` as a decimal of ``type_name``."""
    step = Decimal(1).scaleb(-places)
    return (units.cast(_WHOLE) * F.lit(step)).cast(type_name)


def decimal_mean(total_micro: Column, count: Column, places: int = 2, type_name: str = "decimal(5,2)") -> Column:
    """Mean of rates from their exact sum in millionths, rounded once."""
    factor = 10 ** (6 - places)
    units = round_ratio_half_away(total_micro, count.cast(_WHOLE) * F.lit(factor))
    return F.when(count > 0, scaled(units, places, type_name))


def mean_deviation_value(
    rate_micro: Column, total_micro: Column, count: Column, places: int = 2, type_name: str = "decimal(5,2)"
) -> Column:
    """``rate - sum / n`` from exact millionths, rounded once."""
    factor = 10 ** (6 - places)
    n = count.cast(_WHOLE)
    units = round_ratio_half_away(rate_micro.cast(_WHOLE) * n - total_micro.cast(_WHOLE), n * F.lit(factor))
    return scaled(units, places, type_name)


def percent_rank_value(lower: Column, count: Column, places: int = 3, type_name: str = "decimal(5,3)") -> Column:
    """``lower / (n - 1)`` rounded half away from zero; 0 when ``n`` is 1."""
    units = round_ratio_half_away(lower.cast(_WHOLE) * F.lit(10**places), count - F.lit(1))
    return F.when(count <= 1, F.lit(0).cast(type_name)).otherwise(scaled(units, places, type_name))


def wall_clock(moment: datetime) -> Column:
    """A ``timestamp_ntz`` literal holding exactly this wall-clock time.

    Parsed from text, so neither the driver's nor the session's time zone
    can shift it.
    """
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def over_length(text: Column, limit: int) -> Column:
    """True when ``text`` has more than ``limit`` characters (code points)."""
    return F.char_length(text) > F.lit(limit)


def rate_overflows(rate: Column) -> Column:
    """True when a floating rate cannot be stored as ``DECIMAL(10,6)``."""
    return F.abs(rate) >= F.lit(S.RATE_OVERFLOW_AT)


def exact_mean(rate: Column, places: int = 2, type_name: str = "decimal(10,2)") -> Column:
    """Aggregate: mean of a ``DECIMAL(10,6)`` column, rounded exactly once."""
    total = F.sum(micro_units(rate))
    return decimal_mean(total, F.count(rate), places, type_name)
