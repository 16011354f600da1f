"""Years in which an area's trend turned: the best split of its series into lines."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagepanel import schemas as S

#: Costs this much apart, as a share of the series' whole variation, count as equal.
TIE = 1e-9


def line_errors(years: np.ndarray, rates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared error and slope of the least-squares line of every stretch ``[i, j)``."""
    x, y = years - years.mean(), rates - rates.mean()
    before = np.vstack([np.zeros(6), np.cumsum(np.column_stack([np.ones(len(x)), x, y, x * x, x * y, y * y]), axis=0)])
    n, sx, sy, sxx, sxy, syy = np.moveaxis(before[None] - before[:, None], 2, 0)
    n = np.where(n > 0, n, 1)
    xx, xy, yy = sxx - sx * sx / n, sxy - sx * sy / n, syy - sy * sy / n
    slope = np.divide(xy, xx, out=np.full_like(xy, np.nan), where=xx > 1e-9)
    return np.maximum(yy - np.nan_to_num(slope) * xy, 0), slope


def cheapest_split(errors: np.ndarray, variation: float, least: int, price: float) -> list[int]:
    """Where stretches begin, after the first, in the split of least cost.

    The best split of the first ``j`` points extends that of fewer points by one
    stretch. On equal costs the fewest breaks count, then the earliest.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (-price * variation, [])}
    last = len(errors) - 1
    for j in range(least, last + 1):
        for i in [0, *range(least, j - least + 1)]:
            cost = best[i][0] + errors[i, j] + price * variation
            breaks = best[i][1] + [i] * (i > 0)
            if j in best:
                gap = cost - best[j][0]
                tied = abs(gap) <= TIE * variation
                if not (gap < 0 and not tied or tied and (len(breaks), breaks) < (len(best[j][1]), best[j][1])):
                    continue
            best[j] = cost, breaks
    return best[last][1]


def trend_breaks(latest: DataFrame, least: int = 3, price: float = 0.1) -> DataFrame:
    """Split each area's yearly rates into stretches that follow a line each.

    ``latest`` holds one rate per ``entity`` and ``year``. Every stretch has at least
    ``least`` observed years. A split costs the squared distances from the lines plus,
    for each break, the share ``price`` of the series' squared distances from its
    mean; the cheapest counts. Series too short to split, and constant ones, are one
    stretch. Years without a rate aren't filled.

    Returns ``entity``, ``from_year``, ``to_year``, ``observations`` and ``slope`` in
    points a year, NULL for a single rate.
    """

    @F.pandas_udf("array<struct<from_year:int,to_year:int,observations:bigint,slope:double>>")
    def stretches(years: pd.Series, rates: pd.Series) -> pd.Series:
        out = []
        for at, rate in zip(years, rates):
            order = np.argsort(at)
            at, rate = at[order], rate[order]
            errors, slopes = line_errors(at.astype(float), rate)
            breaks = []
            if len(at) >= 2 * least and np.ptp(rate) > 0:
                breaks = cheapest_split(errors, float(((rate - rate.mean()) ** 2).sum()), least, price)
            out.append(
                [
                    {"from_year": at[i], "to_year": at[j - 1], "observations": j - i, "slope": None if j - i < 2 else slopes[i, j]}
                    for i, j in zip([0, *breaks], [*breaks, len(at)])
                ]
            )
        return pd.Series(out)

    point = F.struct("year", F.col(S.RATE).cast("double").alias("rate"))
    series = latest.groupBy("entity").agg(F.collect_list(point).alias("points"))  # one point a year
    return series.select("entity", F.inline(stretches("points.year", "points.rate")))
