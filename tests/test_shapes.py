"""Series shapes by hand, and groups against k-means from random starts."""

from decimal import Decimal

import numpy as np
from conftest import data_dir

from vintagepanel.operators.shapes import series_shapes, trend_groups
from vintagepanel.operators.versions import latest_version

PANEL = "entity string, year int, unemployment_rate decimal(10,6)"


def test_missing_years_are_filled(spark):
    rows = [("A", 2000, 1), ("A", 2004, 5), ("B", 2001, 2), ("B", 2002, 4), ("C", 2003, 7)]
    found = {r.entity: r["shape"] for r in series_shapes(spark.createDataFrame([(e, y, Decimal(v)) for e, y, v in rows], PANEL)).collect()}
    for entity, line in (("A", [1, 2, 3, 4, 5]), ("B", [2, 2, 4, 4, 4])):
        assert np.allclose(found[entity], (np.array(line) - np.mean(line)) / np.std(line))
    assert found["C"] == [0.0] * 5


def test_groups_are_as_tight_as_the_best_of_random_starts(spark):
    latest = latest_version(spark.read.parquet(f"{data_dir('sf0.001')}/rate_history.parquet")).cache()
    shapes = {r.entity: r["shape"] for r in series_shapes(latest).collect()}
    groups = {r.entity: r for r in trend_groups(latest).collect()}
    assert set(groups) == set(shapes) and {g.group_id for g in groups.values()} == set(range(6))
    x = np.array([shapes[e] for e in sorted(shapes)])
    label = np.array([groups[e].group_id for e in sorted(shapes)])
    means = np.array([x[label == g].mean(axis=0) for g in range(6)])
    apart = np.linalg.norm(x[:, None] - means, axis=2)
    assert np.allclose([groups[e].distance for e in sorted(shapes)], apart[np.arange(len(x)), label])
    assert (apart.argmin(axis=1) != label).mean() <= 0.05
    totals = []
    for seed in range(10):
        centre = x[np.random.default_rng(seed).choice(len(x), 6, replace=False)]
        for _ in range(100):
            near = np.linalg.norm(x[:, None] - centre, axis=2).argmin(axis=1)
            centre = np.array([x[near == g].mean(axis=0) if (near == g).any() else centre[g] for g in range(6)])
        totals.append((np.linalg.norm(x[:, None] - centre, axis=2).min(axis=1) ** 2).sum())
    assert (apart[np.arange(len(x)), label] ** 2).sum() <= 1.1 * min(totals)


def test_few_areas_and_none(spark):
    rows = spark.createDataFrame([("A", 2000, Decimal(1)), ("B", 2001, Decimal(1))], PANEL)
    assert sorted(r.group_id for r in trend_groups(rows).collect()) == [0, 1]
    assert trend_groups(rows.limit(0)).count() == 0
