"""Trend breaks and misspelt names against trying everything."""

import itertools
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from vintagepanel.operators import breaks, renames

PANEL = "entity string, year int, unemployment_rate decimal(10,6)"


def brute_breaks(points: list[tuple[int, int]]) -> list[tuple]:
    def line(part):
        n = len(part)
        mx, my = Fraction(sum(x for x, _ in part), n), Fraction(sum(y for _, y in part), n)
        xx, xy = sum((x - mx) ** 2 for x, _ in part), sum((x - mx) * (y - my) for x, y in part)
        slope = xy / xx if xx else None
        return slope, sum((y - my - (slope or 0) * (x - mx)) ** 2 for x, y in part)

    points = sorted(points)
    n, mean = len(points), Fraction(sum(y for _, y in points), len(points))
    price = sum((y - mean) ** 2 for _, y in points) / 10
    choices = [()]
    if n >= 6 and price:
        choices = [c for k in range(n // 3) for c in itertools.combinations(range(3, n - 2), k) if all(b - a >= 3 for a, b in itertools.pairwise((0, *c, n)))]
    parts = lambda c: [points[a:b] for a, b in itertools.pairwise((0, *c, n))]
    best = min(choices, key=lambda c: (sum(line(p)[1] for p in parts(c)) + len(c) * price, len(c), c))
    return [(p[0][0], p[-1][0], len(p), line(p)[0]) for p in parts(best)]


def test_breaks_equal_trying_all_splits(spark):
    pick = random.Random(1)
    series = {f"area {k}": [(year, pick.randrange(12)) for year in pick.sample(range(1990, 2006), pick.choice((1, 2, 5, 6, 9, 13)))] for k in range(60)}
    series |= {"flat": [(y, 5) for y in range(2000, 2010)], "roof": [(2000 + k, min(k, 10 - k)) for k in range(11)], "tie": [(2000 + k, k % 2) for k in range(12)]}
    rows = [(e, year, Decimal(rate)) for e, points in series.items() for year, rate in points]
    found = {}
    for r in breaks.trend_breaks(spark.createDataFrame(rows, PANEL)).orderBy("entity", "from_year").collect():
        found.setdefault(r.entity, []).append(tuple(r)[1:])
    for entity, points in series.items():
        want = brute_breaks(points)
        assert [f[:3] for f in found[entity]] == [w[:3] for w in want], entity
        assert [f[3] for f in found[entity]] == [None if w[3] is None else pytest.approx(float(w[3]), abs=1e-9) for w in want]
    assert len(found["roof"]) == 2


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_names_equal_comparing_all(spark):
    pick = random.Random(2)
    # Made-up names over few letters, short ones too, so that many are near one another.
    name = lambda: "".join(pick.choice("abé ") for _ in range(pick.choice((0, 1, 2, 3, 5, 8, 12))))
    known = {name(): pick.choice((None, "x", "y", "z")) for _ in range(60)}
    history = [(e, c) for e, c in known.items() for _ in range(2)]
    landed = [(pick.choice((name(), pick.choice(list(known)) + pick.choice(("", " ", "ab", "éab ")), None)), pick.choice((None, "x", "y", "w"))) for _ in range(150)]
    found = renames.resolve_names(spark.createDataFrame(landed, "entity string, code string"), spark.createDataFrame(history, "entity string, code string"))
    want = set()
    for entity, code in {r for r in landed if r[0] not in known}:
        near = min(((edits(entity, k), k) for k in known), default=(9, None)) if entity is not None else (9, None)
        distance, match = near if near[0] <= 3 else (None, None)
        by_code = min(((edits(entity, k) if entity is not None else 0, k) for k, c in known.items() if c == code and code), default=(0, None))[1]
        want.add((entity, code, landed.count((entity, code)), match, distance, by_code, match if by_code is None else by_code))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_names_with_a_common_ending_are_not_all_compared(spark):
    # Made-up names that differ in their first half only.
    pick = random.Random(3)
    known = sorted({"".join(pick.choices("abcdefghij", k=10)) + " Municipality" for _ in range(400)})
    landed = [(f"{name[:4]}x{name[4:]}",) for name in known[::20]]
    pairs = renames.near_pairs(spark.createDataFrame(landed, "entity string"), spark.createDataFrame([(k,) for k in known], "entity string"))
    compared = {(p.entity, p.known) for p in pairs.collect()}
    assert {(entity, entity.replace("x", "")) for (entity,) in landed} <= compared
    assert len(compared) < 5 * len(landed)
