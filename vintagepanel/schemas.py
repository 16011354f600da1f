"""Table schemas, column names and the fixed business constants.

Three stored tables make up the warehouse:

* the **raw snapshot** - one landed release extract with ``load_date``
  stamped in front of the source columns (types inferred at the edge);
* the **history** - every loaded release, keyed ``(entity, year, load_date)``;
* the **mart** - one analytical row per ``(entity, year, source_load_date)``
  plus a surrogate ``record_id`` and audit columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Header of the source CSV extract, in file order.
SOURCE_ENTITY = "Entity"
SOURCE_CODE = "Code"
SOURCE_YEAR = "Year"
SOURCE_RATE = "Unemployment, total (% of total labor force) (modeled ILO estimate)"
SOURCE_HEADER = [SOURCE_ENTITY, SOURCE_CODE, SOURCE_YEAR, SOURCE_RATE]

# Column names of a landed raw snapshot.
RAW_RATE = "unemployment_total_pct"
RAW_COLUMNS = ["load_date", "entity", "code", "year", RAW_RATE]

#: How source header fields are named once landed.
SOURCE_TO_RAW = {
    SOURCE_ENTITY: "entity",
    SOURCE_CODE: "code",
    SOURCE_YEAR: "year",
    SOURCE_RATE: RAW_RATE,
}

EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField(RAW_RATE, T.DoubleType()),
    ]
)

RAW_SCHEMA = T.StructType([T.StructField("load_date", T.StringType())] + EXTRACT_SCHEMA.fields)

# History table (the operational store of every loaded release).
RATE = "unemployment_rate"
RATE_TYPE = T.DecimalType(10, 6)
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("entity", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField(RATE, RATE_TYPE),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]
HISTORY_KEY = ["entity", "year", "load_date"]

# Column rules of the history table (the load refuses rows breaking them).
MAX_ENTITY_CHARS = 255
MAX_CODE_CHARS = 10
#: Smallest absolute rate that no longer fits DECIMAL(10,6) after rounding.
RATE_OVERFLOW_AT = 9999.9999995

# Analytical mart.
METRIC = T.DecimalType(5, 2)
PERCENTILE = T.DecimalType(5, 3)
MART_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField(RATE, RATE_TYPE),
        T.StructField("unemployment_category", T.StringType()),
        T.StructField("prev_year_rate", METRIC),
        T.StructField("year_over_year_change", METRIC),
        T.StructField("trend_direction", T.StringType()),
        T.StructField("global_avg_year", METRIC),
        T.StructField("diff_from_global_avg", METRIC),
        T.StructField("rank_by_year", T.IntegerType()),
        T.StructField("percentile_by_year", PERCENTILE),
        T.StructField("source_load_date", T.DateType()),
        T.StructField("dm_refresh_date", T.DateType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)
MART_COLUMNS = [f.name for f in MART_SCHEMA.fields]
MART_KEY = ["entity", "year", "source_load_date"]

#: Columns produced by the mart computation, in output order.
MART_BUSINESS_COLUMNS = [
    "entity",
    "code",
    "year",
    RATE,
    "source_load_date",
    "unemployment_category",
    "prev_year_rate",
    "year_over_year_change",
    "trend_direction",
    "global_avg_year",
    "diff_from_global_avg",
    "rank_by_year",
    "percentile_by_year",
]

#: Columns an upsert overwrites on a matched key (code, record_id and
#: created_at keep their stored values).
MART_UPDATE_COLUMNS = [
    RATE,
    "unemployment_category",
    "prev_year_rate",
    "year_over_year_change",
    "trend_direction",
    "global_avg_year",
    "diff_from_global_avg",
    "rank_by_year",
    "percentile_by_year",
]

# Rate bands: upper cut (exclusive) and label, lowest first; a rate at a
# cut belongs to the higher band, and anything from the last cut up is
# "Very High".
BAND_CUTS = [(4, "Very Low"), (8, "Low"), (12, "Moderate"), (20, "High")]
TOP_BAND = "Very High"
BAND_LABELS = [label for _, label in BAND_CUTS] + [TOP_BAND]

# Trend labels against the previous observed year.
TREND_NONE = "No previous data"
TREND_DOWN = "Improving"
TREND_UP = "Worsening"
TREND_FLAT = "Stable"

# Dashboard view columns, in order.
TOP_VIEW_COLUMNS = [
    "entity",
    "code",
    "year",
    RATE,
    "rank_by_year",
    "unemployment_category",
    "trend_direction",
]
TRENDS_VIEW_COLUMNS = [
    "entity",
    "code",
    "year",
    RATE,
    "trend_direction",
    "rank_by_year",
    "unemployment_category",
]
CATEGORY_VIEW_COLUMNS = [
    "unemployment_category",
    "year",
    "country_count",
    "avg_rate",
    "min_rate",
    "max_rate",
]

#: Names of the three stored dashboard views.
TOP_VIEW = "mv_top_unemployment_countries"
TRENDS_VIEW = "mv_unemployment_trends"
CATEGORY_VIEW = "mv_unemployment_by_category"
