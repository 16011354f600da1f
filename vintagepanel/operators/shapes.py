"""Grouping areas by the shape of their series, whatever their level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vintagepanel import schemas as S
from vintagepanel.session import run_folder


def series_shapes(latest: DataFrame) -> DataFrame:
    """``entity`` and ``shape``: one value a year, with mean 0 and deviation 1.

    The years run from the first to the last of the whole panel. Missing ones are
    interpolated between their neighbours; before an area's first and after its last
    year, that year's rate is repeated. A constant series becomes all zeros.
    """
    first, last = latest.agg(F.min("year"), F.max("year")).first()
    years = np.arange(first or 0, (last or 0) + 1)

    @F.pandas_udf("array<double>")
    def shape(observed: pd.Series, rates: pd.Series) -> pd.Series:
        out = []
        for at, rate in zip(observed, rates):
            order = np.argsort(at)
            line = np.interp(years, at[order], rate[order])
            spread = line.std() if np.ptp(rate) > 0 else 0
            out.append((line - line.mean()) / spread if spread > 0 else np.zeros(len(line)))
        return pd.Series(out)

    point = F.struct("year", F.col(S.RATE).cast("double").alias("rate"))
    series = latest.groupBy("entity").agg(F.collect_list(point).alias("points"))  # one point a year
    return series.select("entity", shape("points.year", "points.rate").alias("shape"))


def trend_groups(latest: DataFrame, k: int = 6, starts: int = 8) -> DataFrame:
    """Split areas into ``k`` groups whose series rise and fall alike.

    ``latest`` holds one rate per ``entity`` and ``year``. Of several k-means runs,
    the one with the smallest total squared distance counts. Returns ``entity``,
    ``group_id`` and ``distance``, from the area's series to its group's mean series.
    Fewer areas than ``k`` give a group each; an empty panel gives no rows.
    """
    spark = latest.sparkSession
    folder = run_folder(spark, "trend-groups")
    series_shapes(latest).write.parquet(f"{folder}/shapes")
    shapes = spark.read.parquet(f"{folder}/shapes").select("entity", "shape", array_to_vector("shape").alias("features"))
    n = shapes.count()
    if n <= k:
        alone = F.row_number().over(Window.orderBy("entity")) - 1
        return shapes.select("entity", alone.alias("group_id"), F.lit(0.0).alias("distance"))
    shapes = shapes.persist()
    models = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-6).fit(shapes) for seed in range(starts)]
    best = min(models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost))
    grouped = best.transform(shapes).select("entity", "shape", F.col("prediction").alias("group_id"))
    grouped.write.parquet(f"{folder}/groups")
    shapes.unpersist()
    grouped = spark.read.parquet(f"{folder}/groups")
    years = len(best.clusterCenters()[0])
    means = grouped.groupBy("group_id").agg(F.array(*[F.avg(F.col("shape")[i]) for i in range(years)]).alias("mean"))
    apart = F.zip_with("shape", "mean", lambda a, b: (a - b) * (a - b))
    # ``means`` has k rows.
    return grouped.join(F.broadcast(means), "group_id").select(
        "entity", "group_id", F.sqrt(F.aggregate(apart, F.lit(0.0), lambda total, x: total + x)).alias("distance")
    )
