"""Dashboard views over the stored mart.

Every view reads the *current* mart rows (the newest stored version per
entity and year, see :func:`~vintagepanel.operators.versions.current_mart`)
so a superseded version never shows up twice. Table-wide cut-offs (the
latest year, "the last N years") are uncorrelated scalar subqueries: Spark
evaluates them once and pushes the resulting literal into the Parquet scan.

Top-k views use ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: every task keeps its own k best rows and only
those reach the final merge, so no full sort or single-task gather of the
input happens. Ties are broken by entity so the result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagepanel import schemas as S
from vintagepanel.functions.columns import exact_mean
from vintagepanel.operators.versions import current_mart


def _rate() -> Column:
    return F.col(S.RATE)


def max_year(df: DataFrame) -> Column:
    """The table-wide maximum year as a scalar subquery column."""
    return df.agg(F.max("year")).scalar()


def latest_year_of(df: DataFrame) -> DataFrame:
    """Rows of the table-wide latest year (not each entity's own latest)."""
    return df.where(F.col("year") == max_year(df))


def trailing_years_of(df: DataFrame, back: int) -> DataFrame:
    """Rows with ``year >= max(year) - back``; ``back=5`` spans six years."""
    return df.where(F.col("year") >= max_year(df) - F.lit(back))


def top_latest(mart: DataFrame, k: int = 50) -> DataFrame:
    """Top view: the k highest rates of the latest year (NULL rates first)."""
    rows = current_mart(latest_year_of(mart))
    return rows.orderBy(_rate().desc_nulls_first(), F.col("entity").asc()).limit(k).select(*S.TOP_VIEW_COLUMNS)


def recent_average(mart: DataFrame, back: int = 5) -> DataFrame:
    """Unrounded mean rate per entity over ``year >= max(year) - back``."""
    rows = current_mart(trailing_years_of(mart, back))
    return rows.groupBy("entity").agg(F.avg(S.RATE).alias("avg_unemployment_last_5_years"))


def top_entities(mart: DataFrame, k: int = 15, back: int = 5) -> DataFrame:
    """The k entities with the highest recent mean, with their position."""
    mean = F.col("avg_unemployment_last_5_years")
    best = recent_average(mart, back).orderBy(mean.desc_nulls_first(), F.col("entity").asc()).limit(k)
    # ``best`` holds at most k rows, so one ordered window over it is cheap.
    position = F.row_number().over(Window.orderBy(mean.desc_nulls_first(), F.col("entity").asc()))
    return best.select("entity", position.cast("int").alias("rank_position"), mean)


def top_trends(mart: DataFrame, k: int = 15, rank_back: int = 5, show_back: int = 10) -> DataFrame:
    """Trends view: recent series of the k entities with the highest mean."""
    chosen = top_entities(mart, k, rank_back).select("entity")
    rows = current_mart(trailing_years_of(mart, show_back))
    # ``chosen`` has at most k rows: a broadcast semi join keeps ``rows`` in place.
    picked = rows.join(F.broadcast(chosen), "entity", "left_semi")
    return picked.select(*S.TRENDS_VIEW_COLUMNS).orderBy("entity", "year")


def category_stats(mart: DataFrame) -> DataFrame:
    """Category view: rows, mean, min and max rate per band and year."""
    rows = current_mart(mart)
    stats = rows.groupBy("unemployment_category", "year").agg(
        F.count(F.lit(1)).alias("country_count"),
        exact_mean(_rate()).alias("avg_rate"),
        F.min(S.RATE).alias("min_rate"),
        F.max(S.RATE).alias("max_rate"),
    )
    return stats.orderBy(F.col("year").desc(), F.col("avg_rate").desc(), F.col("unemployment_category"))


def _headline(rows: DataFrame, group: list[str]) -> DataFrame:
    """Mean, count, worst entity and its rate per group.

    Mean, count and highest rate are one hash aggregation; the worst
    entity (smallest text among the rows at the highest rate) is then
    picked from those tied rows only, found through a broadcast of one row
    per group, so no aggregation has to sort the whole input.
    """
    rated = rows.where(_rate().isNotNull())
    stats = rated.groupBy(*group).agg(
        exact_mean(_rate()).alias("world_avg"),
        F.count(F.lit(1)).alias("country_count"),
        F.max(S.RATE).alias("worst_rate"),
    )
    tops = stats.select(*group, F.col("worst_rate").alias(S.RATE))
    worst = rated.join(F.broadcast(tops), [*group, S.RATE], "left_semi").groupBy(*group).agg(
        F.min("entity").alias("worst_entity")
    )
    return stats.join(worst, group).select(*group, "world_avg", "country_count", "worst_entity", "worst_rate")


def kpis(mart: DataFrame) -> DataFrame:
    """Headline of the latest year: mean, areas, worst area and its rate.

    Current rows are unique per entity and year, so counting rows of one
    year counts distinct entities.
    """
    rows = current_mart(latest_year_of(mart))
    return _headline(rows, ["year"])


def kpis_by_year(mart: DataFrame) -> DataFrame:
    """The headline figures for every year."""
    return _headline(current_mart(mart), ["year"])


def entity_series(mart: DataFrame, years: int = 34) -> DataFrame:
    """Rate and band per entity and year over the last ``years`` years."""
    rows = current_mart(trailing_years_of(mart, years - 1))
    return rows.select("entity", "year", S.RATE, "unemployment_category").orderBy("entity", "year")


def global_trend(mart: DataFrame) -> DataFrame:
    """Mean rate of all entities per year."""
    rows = current_mart(mart)
    out = rows.groupBy("year").agg(
        exact_mean(_rate()).alias("avg_rate"),
        F.count(_rate()).alias("country_count"),
    )
    return out.orderBy("year")


def literal_top_view(mart: DataFrame, k: int = 50) -> DataFrame:
    """The top view computed over every stored version (no version pick)."""
    rows = latest_year_of(mart)
    return rows.orderBy(_rate().desc_nulls_first(), F.col("entity").asc()).limit(k)


def repeated_view_keys(view: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keys occurring more than once in a view, with their count ``n``."""
    keys = keys or ["entity", "year"]
    return view.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def view_key_check(mart: DataFrame, k: int = 50) -> DataFrame:
    """Keys the literal top view would repeat; empty means publishable."""
    return repeated_view_keys(literal_top_view(mart, k))


def dashboard_views(mart: DataFrame, current_only: bool = True) -> dict[str, DataFrame]:
    """The three stored views, by table name.

    ``current_only=False`` reproduces the literal views over every stored
    version, which may repeat a key and is then refused on publishing.
    """
    if current_only:
        return {
            S.TOP_VIEW: top_latest(mart),
            S.TRENDS_VIEW: top_trends(mart),
            S.CATEGORY_VIEW: category_stats(mart),
        }
    return {
        S.TOP_VIEW: literal_top_view(mart).select(*S.TOP_VIEW_COLUMNS),
        S.TRENDS_VIEW: _literal_trends(mart),
        S.CATEGORY_VIEW: _literal_categories(mart),
    }


def _literal_trends(mart: DataFrame) -> DataFrame:
    mean = F.avg(S.RATE).alias("m")
    best = (
        trailing_years_of(mart, 5)
        .groupBy("entity")
        .agg(mean)
        .orderBy(F.col("m").desc_nulls_first(), F.col("entity"))
        .limit(15)
        .select("entity")
    )
    rows = trailing_years_of(mart, 10).join(F.broadcast(best), "entity", "left_semi")
    return rows.select(*S.TRENDS_VIEW_COLUMNS)


def _literal_categories(mart: DataFrame) -> DataFrame:
    return mart.groupBy("unemployment_category", "year").agg(
        F.count(F.lit(1)).alias("country_count"),
        exact_mean(_rate()).alias("avg_rate"),
        F.min(S.RATE).alias("min_rate"),
        F.max(S.RATE).alias("max_rate"),
    )
