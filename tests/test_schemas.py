"""Published outputs keep the warehouse's column names and types."""

import pytest
from conftest import data_dir

from vintagepanel import queries
from vintagepanel import schemas as S

HISTORY = [(f.name, f.dataType.simpleString()) for f in S.HISTORY_SCHEMA.fields]
MART = [(f.name, f.dataType.simpleString()) for f in S.MART_SCHEMA.fields]
BUSINESS = [(c, S.MART_SCHEMA[c].dataType.simpleString()) for c in S.MART_BUSINESS_COLUMNS]
TOP = [(c, S.MART_SCHEMA[c].dataType.simpleString()) for c in S.TOP_VIEW_COLUMNS]
TRENDS = [(c, S.MART_SCHEMA[c].dataType.simpleString()) for c in S.TRENDS_VIEW_COLUMNS]


def test_category_and_headline_types(spark):
    folder = data_dir("sf0.001")
    cats = queries.category_stats(spark, folder).schema
    assert [f.dataType.simpleString() for f in cats.fields] == [
        "string", "int", "bigint", "decimal(10,2)", "decimal(10,6)", "decimal(10,6)"]
    kpi = queries.kpis(spark, folder).schema
    assert [f.dataType.simpleString() for f in kpi.fields] == ["int", "decimal(10,2)", "bigint", "string", "decimal(10,6)"]
